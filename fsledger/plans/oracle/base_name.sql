SELECT path, regexp_extract(path, '[^/]*$') AS base_name FROM fs_entries
