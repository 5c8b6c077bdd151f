SELECT path, st_atime, st_mtime,
       CAST(floor((1782864000 - st_atime) / 86400.0) AS BIGINT) AS days_acc,
       CAST(floor((1782864000 - st_mtime) / 86400.0) AS BIGINT) AS days_mod
FROM fs_entries WHERE pw_fcount > 0
