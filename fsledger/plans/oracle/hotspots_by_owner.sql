WITH h AS (SELECT uid, path, pw_dirsum FROM fs_entries WHERE pw_fcount > 0 AND pw_dirsum >= 10737418240),
u AS (SELECT id, min(name) AS name FROM posix_users GROUP BY id),
a AS (SELECT uid, count(*) AS n_hotspots, CAST(sum(pw_dirsum) AS BIGINT) AS total_bytes,
             arg_min(path, (-pw_dirsum, path)) AS largest_folder
      FROM h GROUP BY uid)
SELECT a.uid, coalesce(u.name, CAST(a.uid AS VARCHAR)) AS "user", n_hotspots, total_bytes,
       round_even(total_bytes / 1099511627776.0, 3) AS total_tib, largest_folder
FROM a LEFT JOIN u ON u.id = a.uid
