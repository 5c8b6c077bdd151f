WITH crawls AS (
    SELECT root_path, file_name, row_number() OVER (PARTITION BY root_path ORDER BY written_at DESC, file_name DESC) AS age,
           count(*) OVER (PARTITION BY root_path) AS n
    FROM crawl_files
    WHERE delivered_as = 'typed' AND root_path IS NOT NULL
      AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
), files AS (
    SELECT root_path, age, path, st_size, st_mtime, inode
    FROM fs_entries e JOIN crawls c ON e.source_file = c.file_name
    WHERE n > 1 AND age <= 2 AND pw_fcount = -1
    QUALIFY row_number() OVER (
        PARTITION BY root_path, age, path ORDER BY st_ctime DESC, st_mtime DESC, st_size DESC, inode DESC) = 1
), old AS (SELECT * FROM files WHERE age = 2), new AS (SELECT * FROM files WHERE age = 1)
SELECT coalesce(n.root_path, o.root_path) AS root_path, coalesce(n.path, o.path) AS path,
       CASE WHEN o.path IS NULL THEN 'new' WHEN n.path IS NULL THEN 'missing' ELSE 'changed' END AS status,
       o.st_size AS old_bytes, n.st_size AS new_bytes,
       coalesce(n.st_size, 0) - coalesce(o.st_size, 0) AS delta_bytes
FROM old o FULL JOIN new n ON o.root_path = n.root_path AND o.path = n.path
WHERE o.path IS NULL OR n.path IS NULL
   OR o.st_size <> n.st_size OR o.st_mtime <> n.st_mtime OR o.inode <> n.inode
