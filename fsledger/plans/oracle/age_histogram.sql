WITH h AS (
  SELECT pw_dirsum, floor((1782864000 - st_atime) / 86400.0) AS days_acc
  FROM fs_entries WHERE pw_fcount > 0 AND pw_dirsum >= 10737418240
), t AS (SELECT * FROM (VALUES (30), (90), (365), (1095), (1825), (3650), (5475)) v(days))
SELECT CAST(t.days AS BIGINT) AS days, round_even(t.days / 365.0, 1) AS years,
       CAST(coalesce(sum(h.pw_dirsum), 0) AS BIGINT) AS bytes,
       round_even(coalesce(sum(h.pw_dirsum), 0) / 1099511627776.0, 3) AS tib
FROM t LEFT JOIN h ON h.days_acc > t.days
GROUP BY t.days
