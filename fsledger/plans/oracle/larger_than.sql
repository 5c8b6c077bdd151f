SELECT path, st_size, st_mtime FROM fs_entries WHERE st_size > 1048576
