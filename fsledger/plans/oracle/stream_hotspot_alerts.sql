WITH h AS (
  SELECT e.path, c.written_at, e.source_file, e.pw_dirsum
  FROM fs_entries e JOIN crawl_files c ON c.file_name = e.source_file
  WHERE e.pw_fcount > 0 AND e.pw_dirsum >= 10737418240
), f AS (
  SELECT path, min(written_at) AS first_seen FROM h GROUP BY path
), s AS (
  SELECT h.path, f.first_seen, min(h.source_file) AS source_file
  FROM h JOIN f ON f.path = h.path AND h.written_at = f.first_seen GROUP BY h.path, f.first_seen
)
SELECT s.path, s.first_seen, s.source_file, max(h.pw_dirsum) AS pw_dirsum
FROM s JOIN h ON h.path = s.path AND h.source_file = s.source_file
GROUP BY s.path, s.first_seen, s.source_file
