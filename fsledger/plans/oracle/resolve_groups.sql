WITH g AS (SELECT id, min(name) AS name FROM posix_groups GROUP BY id)
SELECT f.path, f.gid, f.pw_dirsum, coalesce(g.name, CAST(f.gid AS VARCHAR)) AS "group"
FROM fs_entries f LEFT JOIN g ON g.id = f.gid WHERE f.pw_fcount > 0
