WITH d AS (
  SELECT source_file, st_dev, inode, path, arg_max(pw_fcount, (pw_fcount, pw_dirsum)) AS pw_fcount,
         arg_max(pw_dirsum, (pw_fcount, pw_dirsum)) AS pw_dirsum
  FROM fs_entries WHERE pw_fcount >= 0 GROUP BY ALL
), c AS (
  SELECT source_file, st_dev, parent_inode, inode, path, max(st_size) FILTER (WHERE pw_fcount = -1) AS fb
  FROM fs_entries GROUP BY ALL
), s AS (
  SELECT source_file, st_dev, parent_inode, count(*) AS child_entries, CAST(coalesce(sum(fb), 0) AS BIGINT) AS child_file_bytes
  FROM c GROUP BY ALL
)
SELECT d.source_file, d.st_dev, d.inode, d.path, d.pw_fcount,
       CAST(coalesce(s.child_entries, 0) AS BIGINT) AS child_entries, d.pw_dirsum,
       CAST(coalesce(s.child_file_bytes, 0) AS BIGINT) AS child_file_bytes
FROM d LEFT JOIN s ON s.source_file = d.source_file AND s.st_dev = d.st_dev AND s.parent_inode = d.inode
WHERE coalesce(s.child_entries, 0) <> d.pw_fcount OR coalesce(s.child_file_bytes, 0) <> d.pw_dirsum
