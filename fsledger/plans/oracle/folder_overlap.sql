WITH files AS (
    SELECT DISTINCT regexp_replace(path, '/?[^/]*$', '') AS folder, regexp_extract(path, '[^/]*$') AS name, st_mtime, st_size
    FROM fs_entries WHERE pw_fcount = -1 AND path IS NOT NULL
), pairs AS (
    SELECT a.folder, b.folder AS other, count(*) AS n
    FROM files a JOIN files b ON a.name = b.name AND a.st_mtime = b.st_mtime AND a.st_size = b.st_size AND a.folder <> b.folder
    GROUP BY ALL
), best AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY folder ORDER BY n DESC, other) = 1
), many AS (
    SELECT name, st_mtime, st_size FROM files GROUP BY ALL HAVING count(*) > 1
), sums AS (
    SELECT f.folder, count(*) AS n_files, count(m.name) AS n_shared, sum(f.st_size) FILTER (m.name IS NOT NULL) AS shared_bytes
    FROM files f LEFT JOIN many m ON f.name = m.name AND f.st_mtime = m.st_mtime AND f.st_size = m.st_size
    GROUP BY f.folder
)
SELECT s.folder, n_files, n_shared, shared_bytes::BIGINT AS shared_bytes, other AS best_match, n AS n_with_best, n = n_files AS fully_copied
FROM sums s JOIN best b ON s.folder = b.folder
