SELECT path, coalesce(extension, '') AS extension, st_size, pw_fcount, source_file
FROM fs_entries WHERE pw_dirsum = 0 AND st_size > 0
