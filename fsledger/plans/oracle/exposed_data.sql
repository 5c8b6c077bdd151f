WITH latest AS (
SELECT inode, parent_inode, depth, path, extension, uid, gid, st_size, st_dev, st_blocks, st_nlink, st_mode,
       st_atime, st_mtime, st_ctime, pw_fcount, pw_dirsum, source_file
FROM (SELECT * FROM (SELECT e.inode, e.parent_inode, e.depth, e.path, coalesce(e.extension, '') AS extension, e.uid, e.gid, e.st_size, e.st_dev, e.st_blocks, e.st_nlink, e.st_mode, e.st_atime, e.st_mtime, e.st_ctime, e.pw_fcount, e.pw_dirsum, e.source_file, c.written_at, row_number() OVER (PARTITION BY e.st_dev, e.inode, e.path ORDER BY c.written_at DESC NULLS LAST, e.source_file DESC, e.st_ctime DESC, e.st_mtime DESC, e.st_size DESC, e.st_atime DESC NULLS LAST, e.parent_inode DESC, e.depth DESC, coalesce(e.extension, '') DESC, e.uid DESC, e.gid DESC, e.st_blocks DESC, e.st_nlink DESC, e.st_mode DESC, e.pw_fcount DESC, e.pw_dirsum DESC) AS rn FROM fs_entries e LEFT JOIN crawl_files c ON c.file_name = e.source_file) WHERE rn = 1)
), users AS (SELECT id, min(name) AS name FROM posix_users GROUP BY id),
entries AS (
    SELECT *, CASE WHEN right(st_mode, 1) BETWEEN '0' AND '7' THEN right(st_mode, 1)::INT ELSE 0 END AS rights FROM latest
), closed AS (SELECT DISTINCT path FROM entries WHERE pw_fcount >= 0 AND rights & 1 = 0),
reachable AS (
    SELECT * FROM entries f WHERE pw_fcount = -1 AND rights & 6 <> 0
    AND NOT EXISTS (SELECT 1 FROM closed d WHERE starts_with(f.path, d.path || '/'))
)
SELECT uid, coalesce(any_value(u.name), uid::VARCHAR) AS "user",
       count(*) FILTER (rights & 4 <> 0) AS n_readable,
       coalesce(sum(st_size) FILTER (rights & 4 <> 0), 0)::BIGINT AS readable_bytes,
       count(*) FILTER (rights & 2 <> 0) AS n_writable,
       coalesce(sum(st_size) FILTER (rights & 2 <> 0), 0)::BIGINT AS writable_bytes
FROM reachable r LEFT JOIN users u ON u.id = r.uid GROUP BY uid
