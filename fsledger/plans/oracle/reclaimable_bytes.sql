WITH g AS (
  SELECT st_size AS bytesize, count(*) AS n
  FROM fs_entries
  WHERE st_size > 1048576 AND strpos(path, '/miniconda3/') = 0 AND strpos(path, '/miniconda2/') = 0
  GROUP BY regexp_extract(path, '[^/]*$'), st_mtime, st_size HAVING count(*) > 1
)
SELECT CAST(coalesce(sum(bytesize * (n - 1)), 0) AS BIGINT) AS total_bytes,
       round_even(coalesce(sum(bytesize * (n - 1)), 0) / 1073741824.0, 3) AS total_gib
FROM g
