SELECT CAST(coalesce(sum(pw_dirsum), 0) AS BIGINT) AS total_bytes,
       round_even(coalesce(sum(pw_dirsum), 0) / 1099511627776.0, 3) AS total_tib
FROM fs_entries WHERE pw_fcount > 0
