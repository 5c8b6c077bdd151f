WITH u AS (SELECT id, min(name) AS name FROM posix_users GROUP BY id)
SELECT f.path, f.uid, f.pw_dirsum, coalesce(u.name, CAST(f.uid AS VARCHAR)) AS "user"
FROM fs_entries f LEFT JOIN u ON u.id = f.uid WHERE f.pw_fcount > 0
