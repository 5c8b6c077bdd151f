SELECT coalesce(extension, '') AS extension,
       CAST(sum(st_size) AS BIGINT) AS bytes,
       CAST(coalesce(sum(st_size) FILTER (WHERE floor((1782864000 - st_atime) / 86400.0) > 365), 0) AS BIGINT) AS stale_bytes,
       count(*) FILTER (WHERE floor((1782864000 - st_atime) / 86400.0) > 365) AS stale_files
FROM fs_entries WHERE pw_fcount = -1 AND st_size > 0 GROUP BY 1
