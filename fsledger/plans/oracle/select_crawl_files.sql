SELECT file_name, root_path, st_dev, written_at, bytes, delivered_as FROM crawl_files
WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
