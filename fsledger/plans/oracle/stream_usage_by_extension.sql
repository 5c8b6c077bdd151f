SELECT coalesce(extension, '') AS extension, CAST(sum(st_size) AS BIGINT) AS bytes, count(*) AS n_entries
FROM fs_entries WHERE pw_dirsum = 0 AND st_size > 0 GROUP BY 1
