SELECT st_dev, count(*) FILTER (WHERE pw_fcount = -1) AS n_files,
       CAST(sum(st_size) AS BIGINT) AS bytes,
       CAST(sum(st_blocks * 512) AS BIGINT) AS allocated_bytes,
       round_even(sum(st_size) / 1073741824.0, 3) AS gib
FROM fs_entries WHERE pw_dirsum = 0 GROUP BY st_dev
