WITH f AS (
  SELECT file_name AS file, bytes FROM crawl_files
  WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') AND bytes > 0
)
SELECT file, bytes, CAST(sum(bytes) OVER (ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_bytes,
       round_even(sum(bytes) OVER (ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1073741824.0, 3) AS cumulative_gib
FROM f
