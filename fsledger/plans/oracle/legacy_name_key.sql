WITH p AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS name,
         CASE WHEN strpos(path, '.') = 0 THEN 0 ELSE length(regexp_extract(path, '[^.]*$')) + 1 END AS d
  FROM fs_entries
)
SELECT path,
       CASE WHEN strpos(path, '/') = 0 OR length(path) - length(name) - d <= 0 THEN ''
            ELSE left(name, length(path) - length(name) - d) END AS key
FROM p
