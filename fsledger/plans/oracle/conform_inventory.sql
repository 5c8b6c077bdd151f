SELECT inode, parent_inode, depth, path, coalesce(extension, '') AS extension, uid, gid, st_size, st_dev,
       st_blocks, st_nlink, st_mode, st_atime, st_mtime, st_ctime, pw_fcount, pw_dirsum
FROM fs_entries
