WITH p AS (
  SELECT path, st_mtime, st_size, regexp_extract(path, '[^/]*$') AS name,
         CASE WHEN strpos(path, '.') = 0 THEN 0 ELSE length(regexp_extract(path, '[^.]*$')) + 1 END AS d
  FROM fs_entries
  WHERE st_size > 1048576 AND strpos(path, '/miniconda3/') = 0 AND strpos(path, '/miniconda2/') = 0
), c AS (
  SELECT CASE WHEN strpos(path, '/') = 0 OR length(path) - length(name) - d <= 0 THEN ''
              ELSE left(name, length(path) - length(name) - d) END AS filename,
         st_mtime AS modified, st_size AS bytesize, path
  FROM p
)
SELECT filename, modified, bytesize, count(*) AS "no", list_sort(list(path)) AS duplicates
FROM c GROUP BY filename, modified, bytesize HAVING count(*) > 1
