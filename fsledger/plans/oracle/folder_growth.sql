WITH cur AS (SELECT path, uid, gid, st_atime, st_mtime, pw_fcount, pw_dirsum, pw_dirsum // 1099511627776 AS TiB, pw_dirsum // 1073741824 AS GiB, (pw_dirsum // 1048576) // pw_fcount AS MiBAvg, source_file, written_at FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY written_at DESC NULLS LAST, source_file DESC, inode DESC) AS rn2 FROM (SELECT * FROM (SELECT e.inode, e.parent_inode, e.depth, e.path, coalesce(e.extension, '') AS extension, e.uid, e.gid, e.st_size, e.st_dev, e.st_blocks, e.st_nlink, e.st_mode, e.st_atime, e.st_mtime, e.st_ctime, e.pw_fcount, e.pw_dirsum, e.source_file, c.written_at, row_number() OVER (PARTITION BY e.st_dev, e.inode, e.path ORDER BY c.written_at DESC NULLS LAST, e.source_file DESC, e.st_ctime DESC, e.st_mtime DESC, e.st_size DESC, e.st_atime DESC NULLS LAST, e.parent_inode DESC, e.depth DESC, coalesce(e.extension, '') DESC, e.uid DESC, e.gid DESC, e.st_blocks DESC, e.st_nlink DESC, e.st_mode DESC, e.pw_fcount DESC, e.pw_dirsum DESC) AS rn FROM fs_entries e LEFT JOIN crawl_files c ON c.file_name = e.source_file) WHERE rn = 1) WHERE pw_fcount > 0) WHERE rn2 = 1), prev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY imported_at DESC, pw_dirsum DESC, uid DESC, gid DESC, st_atime DESC, st_mtime DESC, pw_fcount DESC) AS rp FROM folder_history) WHERE rp = 1)
SELECT coalesce(p.path, c.path) AS path, p.pw_dirsum AS prev_bytes, p.imported_at AS prev_imported_at,
       c.pw_dirsum AS curr_bytes, CAST(coalesce(c.pw_dirsum, 0) - coalesce(p.pw_dirsum, 0) AS BIGINT) AS delta_bytes,
       CASE WHEN p.path IS NULL THEN 'new' WHEN c.path IS NULL THEN 'deleted'
            WHEN c.pw_dirsum <> p.pw_dirsum THEN 'changed' ELSE 'same' END AS status
FROM prev p FULL OUTER JOIN cur c ON c.path = p.path
