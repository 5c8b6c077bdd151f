WITH u AS (
  SELECT coalesce(extension, '') AS extension, CAST(sum(st_size) AS BIGINT) AS bytes
  FROM fs_entries WHERE pw_dirsum = 0 AND st_size > 0 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, extension) AS INTEGER) AS rank, extension, bytes
FROM u ORDER BY bytes DESC, extension LIMIT 10
