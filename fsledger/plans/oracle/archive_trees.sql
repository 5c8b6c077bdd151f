WITH latest AS (
SELECT inode, parent_inode, depth, path, extension, uid, gid, st_size, st_dev, st_blocks, st_nlink, st_mode,
       st_atime, st_mtime, st_ctime, pw_fcount, pw_dirsum, source_file
FROM (SELECT * FROM (SELECT e.inode, e.parent_inode, e.depth, e.path, coalesce(e.extension, '') AS extension, e.uid, e.gid, e.st_size, e.st_dev, e.st_blocks, e.st_nlink, e.st_mode, e.st_atime, e.st_mtime, e.st_ctime, e.pw_fcount, e.pw_dirsum, e.source_file, c.written_at, row_number() OVER (PARTITION BY e.st_dev, e.inode, e.path ORDER BY c.written_at DESC NULLS LAST, e.source_file DESC, e.st_ctime DESC, e.st_mtime DESC, e.st_size DESC, e.st_atime DESC NULLS LAST, e.parent_inode DESC, e.depth DESC, coalesce(e.extension, '') DESC, e.uid DESC, e.gid DESC, e.st_blocks DESC, e.st_nlink DESC, e.st_mode DESC, e.pw_fcount DESC, e.pw_dirsum DESC) AS rn FROM fs_entries e LEFT JOIN crawl_files c ON c.file_name = e.source_file) WHERE rn = 1)
), folders AS (
SELECT path, uid, gid, st_atime, st_mtime, pw_fcount, pw_dirsum, pw_dirsum // 1099511627776 AS TiB, pw_dirsum // 1073741824 AS GiB, (pw_dirsum // 1048576) // pw_fcount AS MiBAvg, source_file, written_at FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY written_at DESC NULLS LAST, source_file DESC, inode DESC) AS rn2 FROM (SELECT * FROM (SELECT e.inode, e.parent_inode, e.depth, e.path, coalesce(e.extension, '') AS extension, e.uid, e.gid, e.st_size, e.st_dev, e.st_blocks, e.st_nlink, e.st_mode, e.st_atime, e.st_mtime, e.st_ctime, e.pw_fcount, e.pw_dirsum, e.source_file, c.written_at, row_number() OVER (PARTITION BY e.st_dev, e.inode, e.path ORDER BY c.written_at DESC NULLS LAST, e.source_file DESC, e.st_ctime DESC, e.st_mtime DESC, e.st_size DESC, e.st_atime DESC NULLS LAST, e.parent_inode DESC, e.depth DESC, coalesce(e.extension, '') DESC, e.uid DESC, e.gid DESC, e.st_blocks DESC, e.st_nlink DESC, e.st_mode DESC, e.pw_fcount DESC, e.pw_dirsum DESC) AS rn FROM fs_entries e LEFT JOIN crawl_files c ON c.file_name = e.source_file) WHERE rn = 1) WHERE pw_fcount > 0) WHERE rn2 = 1
), users AS (SELECT id, min(name) AS name FROM posix_users GROUP BY id),
files AS (
    SELECT path, st_size, st_atime, coalesce((1782864000 - st_atime) // 86400 > 365, false) AS cold
    FROM latest WHERE pw_fcount = -1
), archivable AS (
    SELECT d.path, any_value(d.uid) AS uid, count(*) AS n_files, sum(f.st_size)::BIGINT AS bytes, max(f.st_atime) AS last_access
    FROM folders d JOIN files f ON starts_with(f.path, d.path || '/') GROUP BY d.path HAVING bool_and(f.cold)
)
SELECT a.path, a.uid, coalesce(u.name, a.uid::VARCHAR) AS "user", a.n_files, a.bytes, a.last_access
FROM archivable a LEFT JOIN users u ON u.id = a.uid
WHERE NOT EXISTS (SELECT 1 FROM archivable b WHERE starts_with(a.path, b.path || '/'))
