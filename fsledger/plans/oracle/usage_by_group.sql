WITH names AS (SELECT id, min(name) AS name FROM posix_groups GROUP BY id),
u AS (SELECT gid, count(*) AS n_entries, CAST(sum(st_size) AS BIGINT) AS bytes
      FROM fs_entries WHERE pw_dirsum = 0 GROUP BY gid)
SELECT gid, coalesce(n.name, CAST(gid AS VARCHAR)) AS "group", n_entries, bytes,
       round_even(bytes / 1073741824.0, 3) AS gib
FROM u LEFT JOIN names n ON n.id = u.gid
