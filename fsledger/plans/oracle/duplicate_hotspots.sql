WITH c AS (
  SELECT regexp_extract(path, '[^/]*$') AS filename, st_mtime AS modified, st_size AS bytesize, path, uid
  FROM fs_entries
  WHERE st_size > 1048576 AND strpos(path, '/miniconda3/') = 0 AND strpos(path, '/miniconda2/') = 0
), r AS (
  SELECT *, count(*) OVER (PARTITION BY filename, modified, bytesize) AS n,
         row_number() OVER (PARTITION BY filename, modified, bytesize ORDER BY path, uid) AS rn
  FROM c
)
SELECT CASE WHEN strpos(path, '/') = 0 THEN '' ELSE left(path, length(path) - length(filename) - 1) END AS directory,
       count(*) AS n_copies, CAST(sum(bytesize) AS BIGINT) AS bytes
FROM r WHERE n > 1 AND rn > 1 GROUP BY 1
