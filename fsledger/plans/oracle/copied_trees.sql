WITH latest AS ({latest_entries}), folders AS (
    SELECT DISTINCT path FROM latest WHERE pw_fcount > 0
), beneath AS (
    SELECT DISTINCT d.path, substr(f.path, length(d.path) + 2) AS rest, f.st_mtime, f.st_size
    FROM folders d JOIN latest f ON f.pw_fcount = -1 AND starts_with(f.path, d.path || '/')
), contents AS (
    SELECT path, list({'a': rest, 'b': st_mtime, 'c': st_size} ORDER BY rest, st_mtime, st_size) AS content, count(*) AS n_files, sum(st_size)::BIGINT AS bytes
    FROM beneath GROUP BY path
), copied AS (
    SELECT path, min(path) OVER same AS copy_of, count(*) OVER same AS n_copies, n_files, bytes
    FROM contents WINDOW same AS (PARTITION BY content)
    QUALIFY n_copies > 1
)
SELECT * FROM copied a WHERE NOT EXISTS (SELECT 1 FROM copied b WHERE starts_with(a.path, b.path || '/'))
