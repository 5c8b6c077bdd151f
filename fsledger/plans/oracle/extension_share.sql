WITH u AS (
  SELECT coalesce(extension, '') AS extension, CAST(sum(st_size) AS BIGINT) AS bytes
  FROM fs_entries WHERE pw_dirsum = 0 AND st_size > 0 GROUP BY 1
)
SELECT extension, round_even(bytes / (SELECT CAST(sum(bytes) AS DOUBLE) FROM u), 2) AS share, bytes
FROM u ORDER BY bytes DESC, extension
