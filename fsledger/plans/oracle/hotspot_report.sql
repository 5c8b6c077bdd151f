WITH h AS (SELECT * FROM (SELECT path, uid, gid, st_atime, st_mtime, pw_fcount, pw_dirsum, pw_dirsum // 1099511627776 AS TiB, pw_dirsum // 1073741824 AS GiB, CASE WHEN pw_fcount = 0 THEN NULL ELSE (pw_dirsum // 1048576) // pw_fcount END AS MiBAvg FROM fs_entries WHERE pw_fcount > 0) WHERE pw_dirsum >= 10737418240),
u AS (SELECT id, min(name) AS name FROM posix_users GROUP BY id),
g AS (SELECT id, min(name) AS name FROM posix_groups GROUP BY id)
SELECT h.path AS folder, coalesce(u.name, CAST(h.uid AS VARCHAR)) AS "user",
       coalesce(g.name, CAST(h.gid AS VARCHAR)) AS "group",
       CAST(floor((1782864000 - h.st_atime) / 86400.0) AS BIGINT) AS days_acc,
       CAST(floor((1782864000 - h.st_mtime) / 86400.0) AS BIGINT) AS days_mod,
       h.pw_fcount, h.pw_dirsum, h.TiB, h.GiB, h.MiBAvg
FROM h LEFT JOIN u ON u.id = h.uid LEFT JOIN g ON g.id = h.gid
