SELECT n.name, count(e.path) AS n_entries, CAST(coalesce(sum(e.st_size), 0) AS BIGINT) AS bytes
FROM (VALUES ('miniconda3'), ('miniconda2')) n(name)
LEFT JOIN fs_entries e ON e.pw_dirsum = 0 AND strpos(e.path, '/' || n.name || '/') > 0
GROUP BY n.name
