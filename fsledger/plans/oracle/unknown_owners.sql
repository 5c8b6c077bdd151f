SELECT 'user' AS kind, uid AS id, count(*) AS n_entries,
       CAST(coalesce(sum(st_size) FILTER (WHERE pw_dirsum = 0), 0) AS BIGINT) AS bytes
FROM fs_entries WHERE uid NOT IN (SELECT id FROM posix_users) GROUP BY uid
UNION ALL
SELECT 'group' AS kind, gid AS id, count(*) AS n_entries,
       CAST(coalesce(sum(st_size) FILTER (WHERE pw_dirsum = 0), 0) AS BIGINT) AS bytes
FROM fs_entries WHERE gid NOT IN (SELECT id FROM posix_groups) GROUP BY gid
