WITH i AS (
  SELECT st_dev, inode, count(*) AS n, sum(st_size) AS apparent, max(st_size) AS size, max(st_blocks) AS blocks
  FROM fs_entries WHERE pw_fcount = -1 GROUP BY st_dev, inode
)
SELECT st_dev, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(apparent) AS BIGINT) AS apparent_bytes,
       count(*) AS n_inodes, CAST(sum(size) AS BIGINT) AS unique_bytes,
       CAST(sum(blocks * 512) AS BIGINT) AS allocated_bytes
FROM i GROUP BY st_dev
