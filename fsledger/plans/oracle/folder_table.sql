SELECT path, uid, gid, st_atime, st_mtime, pw_fcount, pw_dirsum, pw_dirsum // 1099511627776 AS TiB, pw_dirsum // 1073741824 AS GiB, CASE WHEN pw_fcount = 0 THEN NULL ELSE (pw_dirsum // 1048576) // pw_fcount END AS MiBAvg FROM fs_entries WHERE pw_fcount > 0
