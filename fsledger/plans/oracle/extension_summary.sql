WITH u AS (
  SELECT coalesce(extension, '') AS extension, sum(st_size) AS bytes
  FROM fs_entries WHERE pw_dirsum = 0 AND st_size > 0 GROUP BY 1
)
SELECT count(*) AS n_types, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes,
       round_even(coalesce(sum(bytes), 0) / 1073741824.0, 3) AS total_gib
FROM u
