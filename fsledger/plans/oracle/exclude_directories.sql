SELECT path, st_size, st_mtime FROM fs_entries
WHERE strpos(path, '/miniconda3/') = 0 AND strpos(path, '/miniconda2/') = 0
