SELECT CAST(coalesce(sum(st_size), 0) AS BIGINT) AS total_bytes,
       round_even(coalesce(sum(st_size), 0) / 1073741824.0, 3) AS total_gib
FROM fs_entries WHERE pw_dirsum = 0
