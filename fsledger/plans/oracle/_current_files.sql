SELECT *
FROM (
    SELECT e.*, c.written_at
    FROM fs_entries e LEFT JOIN crawl_files c ON c.file_name = e.source_file
    QUALIFY row_number() OVER (
        PARTITION BY e.st_dev, e.inode, e.path
        ORDER BY c.written_at DESC NULLS LAST, e.source_file DESC, e.st_ctime DESC, e.st_mtime DESC, e.st_size DESC, e.st_atime DESC NULLS LAST) = 1
)
WHERE pw_fcount = -1
QUALIFY row_number() OVER (PARTITION BY path ORDER BY written_at DESC NULLS LAST, source_file DESC, inode DESC, st_dev DESC) = 1
