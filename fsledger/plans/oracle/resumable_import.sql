SELECT path, uid, gid, st_atime, st_mtime, pw_fcount, pw_dirsum, pw_dirsum // 1099511627776 AS TiB,
       pw_dirsum // 1073741824 AS GiB, (pw_dirsum // 1048576) // pw_fcount AS MiBAvg, source_file
FROM fs_entries
WHERE pw_fcount > 0 AND source_file IN (SELECT file_name FROM crawl_files WHERE delivered_as = 'typed')
