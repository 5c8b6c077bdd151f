SELECT inode, parent_inode, depth, path, extension, uid, gid, st_size, st_dev, st_blocks, st_nlink, st_mode,
       st_atime, st_mtime, st_ctime, pw_fcount, pw_dirsum, source_file, count(*) AS n
FROM fs_entries GROUP BY ALL HAVING count(*) > 1
