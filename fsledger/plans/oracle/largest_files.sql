SELECT CAST(row_number() OVER (ORDER BY st_size DESC, path, source_file, inode, uid, st_mtime) AS INTEGER) AS rank,
       path, st_size, uid, st_mtime, source_file
FROM fs_entries WHERE pw_fcount = -1
ORDER BY st_size DESC, path, source_file, inode, uid, st_mtime LIMIT 100
