WITH r AS (
  SELECT e.*, CAST(floor(epoch(c.written_at)) AS BIGINT) AS written
  FROM fs_entries e JOIN crawl_files c ON c.file_name = e.source_file
)
SELECT source_file, path, inode, 'st_atime' AS field, st_atime AS value, st_atime - written AS seconds_ahead FROM r WHERE st_atime > written
UNION ALL
SELECT source_file, path, inode, 'st_mtime', st_mtime, st_mtime - written FROM r WHERE st_mtime > written
UNION ALL
SELECT source_file, path, inode, 'st_ctime', st_ctime, st_ctime - written FROM r WHERE st_ctime > written
UNION ALL
SELECT source_file, path, inode, 'st_mtime_zero', st_mtime, CAST(NULL AS BIGINT) FROM r WHERE st_mtime = 0
