SELECT CAST(coalesce(sum(bytesize * ("no" - 1)), 0) AS BIGINT) AS total_bytes,
       round_even(coalesce(sum(bytesize * ("no" - 1)), 0) / 1073741824.0, 3) AS total_gib
FROM dup_reports
