WITH c AS (
  SELECT regexp_extract(path, '[^/]*$') AS filename, st_mtime AS modified, st_size AS bytesize, path
  FROM fs_entries
  WHERE st_size > 1048576 AND strpos(path, '/miniconda3/') = 0 AND strpos(path, '/miniconda2/') = 0
)
SELECT filename, modified, bytesize, count(*) AS "no", list_sort(list(path)) AS duplicates
FROM c GROUP BY filename, modified, bytesize HAVING count(*) > 1
