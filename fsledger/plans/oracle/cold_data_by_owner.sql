WITH h AS (SELECT uid, pw_dirsum, floor((1782864000 - st_atime) / 86400.0) AS days_acc
           FROM fs_entries WHERE pw_fcount > 0 AND pw_dirsum >= 10737418240),
u AS (SELECT id, min(name) AS name FROM posix_users GROUP BY id),
a AS (SELECT uid, count(*) AS n_hotspots, CAST(sum(pw_dirsum) AS BIGINT) AS hotspot_bytes,
             CAST(coalesce(sum(pw_dirsum) FILTER (WHERE days_acc > 365), 0) AS BIGINT) AS cold_bytes
      FROM h GROUP BY uid)
SELECT a.uid, coalesce(u.name, CAST(a.uid AS VARCHAR)) AS "user", n_hotspots, hotspot_bytes, cold_bytes,
       CAST(cold_bytes AS DOUBLE) / hotspot_bytes AS cold_share
FROM a LEFT JOIN u ON u.id = a.uid
