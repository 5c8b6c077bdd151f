SELECT e.source_file, e.path, e.inode, e.parent_inode, e.st_dev, e.pw_fcount >= 0 AS is_dir
FROM fs_entries e
WHERE e.parent_inode <> 0 AND NOT EXISTS (
  SELECT 1 FROM fs_entries d
  WHERE d.source_file = e.source_file AND d.st_dev = e.st_dev AND d.pw_fcount >= 0 AND d.inode = e.parent_inode)
