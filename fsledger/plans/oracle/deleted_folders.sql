WITH recent AS (SELECT DISTINCT * FROM folder_history WHERE imported_at = (SELECT max(imported_at) FROM folder_history))
SELECT path, uid, gid, pw_fcount, pw_dirsum, imported_at FROM recent
WHERE path NOT IN (SELECT path FROM fs_entries WHERE pw_fcount > 0)
