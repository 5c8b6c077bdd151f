WITH f AS (
  SELECT * FROM crawl_files
  WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
)
SELECT CAST(timezone('UTC', f.written_at) AS DATE) AS day, count(*) AS n_files, CAST(sum(bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f g WHERE g.root_path = f.root_path AND g.written_at < f.written_at)) AS n_rescans
FROM f GROUP BY 1
