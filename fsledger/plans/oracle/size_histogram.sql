WITH f AS (
  SELECT st_size, CASE WHEN st_size = 0 THEN -1 ELSE CAST(floor(log2(st_size)) AS INTEGER) END AS k0
  FROM fs_entries WHERE pw_fcount = -1
), g AS (
  SELECT st_size,
         CASE WHEN k0 < 0 THEN -1
              WHEN (CAST(1 AS HUGEINT) << k0) > st_size THEN k0 - 1
              WHEN (CAST(1 AS HUGEINT) << (k0 + 1)) <= st_size THEN k0 + 1
              ELSE k0 END AS size_class
  FROM f
)
SELECT CAST(size_class AS INTEGER) AS size_class,
       CAST(CASE WHEN size_class < 0 THEN 0 ELSE (CAST(1 AS HUGEINT) << size_class) END AS BIGINT) AS lower_bytes,
       count(*) AS n_files, CAST(sum(st_size) AS BIGINT) AS bytes
FROM g GROUP BY size_class
