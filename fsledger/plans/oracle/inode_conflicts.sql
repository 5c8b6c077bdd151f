SELECT st_dev, inode, count(*) AS n, count(DISTINCT path) AS n_paths, count(DISTINCT source_file) AS n_files,
       list_sort(list(DISTINCT path)) AS paths
FROM fs_entries GROUP BY st_dev, inode HAVING count(*) > 1
