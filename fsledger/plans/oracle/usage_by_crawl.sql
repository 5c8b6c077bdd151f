WITH f AS (
  SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE pw_fcount >= 0) AS n_dirs,
         CAST(coalesce(sum(st_size) FILTER (WHERE pw_dirsum = 0), 0) AS BIGINT) AS bytes
  FROM fs_entries GROUP BY source_file
)
SELECT c.file_name, c.root_path, c.written_at,
       CAST(coalesce(f.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(f.n_dirs, 0) AS BIGINT) AS n_dirs,
       CAST(coalesce(f.bytes, 0) AS BIGINT) AS bytes
FROM crawl_files c LEFT JOIN f ON f.source_file = c.file_name
WHERE c.delivered_as = 'typed'
