WITH r AS (SELECT * FROM fs_entries)
SELECT source_file, inode, path, depth, 'bad_mode' AS rule FROM r WHERE NOT regexp_full_match(st_mode, '0[0-7]{6}')
UNION ALL
SELECT source_file, inode, path, depth, 'kind_mismatch' FROM r
 WHERE (starts_with(st_mode, '004') AND pw_fcount = -1) OR (NOT starts_with(st_mode, '004') AND pw_fcount >= 0)
UNION ALL
SELECT source_file, inode, path, depth, 'bad_counts' FROM r WHERE pw_fcount < -1 OR (pw_fcount = -1 AND pw_dirsum <> 0)
UNION ALL
SELECT source_file, inode, path, depth, 'negative_size' FROM r WHERE st_size < 0 OR st_blocks < 0 OR pw_dirsum < 0
UNION ALL
SELECT source_file, inode, path, depth, 'bad_root' FROM r WHERE (depth = -1) <> (parent_inode = 0)
UNION ALL
SELECT source_file, inode, path, depth, 'zero_mtime' FROM r WHERE st_mtime = 0
