WITH crawls AS (
    SELECT root_path, file_name, row_number() OVER (PARTITION BY root_path ORDER BY written_at DESC, file_name DESC) AS age,
           count(*) OVER (PARTITION BY root_path) AS n
    FROM crawl_files
    WHERE delivered_as = 'typed' AND root_path IS NOT NULL
      AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
), entries AS (
    SELECT c.root_path, age, e.* FROM fs_entries e JOIN crawls c ON e.source_file = c.file_name WHERE n > 1 AND age <= 2
), files AS (
    SELECT * FROM entries WHERE pw_fcount = -1
    QUALIFY row_number() OVER (PARTITION BY root_path, age, path ORDER BY st_ctime DESC, st_mtime DESC, st_size DESC, inode DESC) = 1
), directories AS (
    SELECT root_path, age, st_dev, inode, min(path) AS path FROM entries WHERE pw_fcount >= 0 GROUP BY ALL
), moved AS (
    SELECT n.root_path, n.st_dev, n.inode, o.path AS old_path, n.path AS new_path
    FROM directories n JOIN directories o ON n.root_path = o.root_path AND n.st_dev = o.st_dev AND n.inode = o.inode
    WHERE n.age = 1 AND o.age = 2 AND n.path <> o.path
), top AS (
    SELECT * FROM moved m WHERE NOT EXISTS (
        SELECT 1 FROM moved a WHERE a.root_path = m.root_path AND starts_with(m.old_path, a.old_path || '/')
          AND m.new_path = a.new_path || substr(m.old_path, length(a.old_path) + 1))
), found AS (
    SELECT t.root_path, t.st_dev, t.inode, n.st_size, o.path IS NOT NULL AS kept
    FROM top t JOIN files n ON n.age = 1 AND n.root_path = t.root_path AND starts_with(n.path, t.new_path || '/')
    LEFT JOIN files o ON o.age = 2 AND o.root_path = t.root_path AND o.path = t.old_path || substr(n.path, length(t.new_path) + 1)
         AND o.inode = n.inode AND o.st_size = n.st_size AND o.st_mtime = n.st_mtime
)
SELECT t.root_path, t.st_dev, t.inode, t.old_path, t.new_path, count(f.st_size) AS n_files,
       coalesce(sum(f.st_size), 0)::BIGINT AS bytes, coalesce(sum(f.st_size) FILTER (f.kept), 0)::BIGINT AS kept_bytes
FROM top t LEFT JOIN found f ON t.root_path = f.root_path AND t.st_dev = f.st_dev AND t.inode = f.inode
GROUP BY ALL
