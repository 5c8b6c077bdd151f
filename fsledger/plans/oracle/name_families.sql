WITH files AS ({current_files}), named AS (
    SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, regexp_extract(path, '[^/]*$') AS name, st_size, st_mtime
    FROM files WHERE path IS NOT NULL
), patterns AS (
    SELECT *, CASE WHEN contains(name, '.') AND NOT regexp_matches(name, '\.[0-9]*$')
        THEN regexp_replace(regexp_extract(name, '(?s)^(.*\.)[^.]*$', 1), '[0-9]+', '#', 'g') || regexp_extract(name, '[^.]*$')
        ELSE regexp_replace(name, '[0-9]+', '#', 'g') END AS pattern
    FROM named
)
SELECT folder, pattern, count(*) AS n_files, sum(st_size)::BIGINT AS bytes,
       last(name ORDER BY st_mtime, name) AS newest, (sum(st_size) - last(st_size ORDER BY st_mtime, name))::BIGINT AS older_bytes
FROM patterns GROUP BY folder, pattern HAVING count(*) > 1
