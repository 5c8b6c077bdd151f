WITH files AS ({current_files}), folders AS (
    SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, count(*) AS n_files, sum(st_size)::BIGINT AS bytes
    FROM files WHERE (1782864000 - st_atime) // 86400 > 365 AND path IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT row_number() OVER (ORDER BY bytes DESC, folder) AS rank, folder, n_files, bytes,
           sum(bytes) OVER (ORDER BY bytes DESC, folder ROWS UNBOUNDED PRECEDING) AS freed, sum(bytes) OVER () AS whole
    FROM folders
)
SELECT rank, folder, n_files, bytes, freed::BIGINT AS freed_bytes FROM ranked WHERE whole > 0 AND 10 * (freed - bytes) < 9 * whole
