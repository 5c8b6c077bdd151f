WITH l0 AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS text
  FROM raw_lines
), l1 AS (
  SELECT *, (length(text) - length(replace(text, '"', ''))) % 2 AS odd FROM l0
), l2 AS (
  SELECT *, coalesce(sum(odd) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts
  FROM l1
), l3 AS (
  SELECT *, max(CASE WHEN starts THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec_line
  FROM l2
), recs AS (
  SELECT file_name, rec_line AS line_no, count(*) AS n_lines, string_agg(text, chr(10) ORDER BY line_no) AS text,
         sum(odd) % 2 = 1 AS open
  FROM l3 GROUP BY file_name, rec_line
), kept AS (
  SELECT *, list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
             lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields,
         NOT open AND regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS well_quoted
  FROM recs WHERE text <> '' AND text <> 'inode,parent-inode,directory-depth,"filename","fileExtension",UID,GID,st_size,st_dev,st_blocks,st_nlink,"st_mode",st_atime,st_mtime,st_ctime,pw_fcount,pw_dirsum'
), classified AS (
  SELECT *, CASE
    WHEN NOT well_quoted THEN 'quoting'
    WHEN len(fields) <> 17 THEN 'field_count'
    WHEN NOT list_bool_and(list_transform([1,2,3,6,7,8,9,10,11,14,15,16,17],
           lambda i: regexp_full_match(fields[i], '[+-]?[0-9]+') AND TRY_CAST(fields[i] AS BIGINT) IS NOT NULL))
      OR NOT (fields[13] = '' OR (regexp_full_match(fields[13], '[+-]?[0-9]+') AND TRY_CAST(fields[13] AS BIGINT) IS NOT NULL))
      THEN 'number'
    END AS reason
  FROM kept
), parsed AS (
  SELECT file_name, line_no,
    CAST(fields[1] AS BIGINT) AS inode, CAST(fields[2] AS BIGINT) AS parent_inode, CAST(fields[3] AS INTEGER) AS depth,
    fields[4] AS path, fields[5] AS extension, CAST(fields[6] AS BIGINT) AS uid, CAST(fields[7] AS BIGINT) AS gid,
    CAST(fields[8] AS BIGINT) AS st_size, CAST(fields[9] AS BIGINT) AS st_dev, CAST(fields[10] AS BIGINT) AS st_blocks,
    CAST(fields[11] AS BIGINT) AS st_nlink, fields[12] AS st_mode, CAST(nullif(fields[13], '') AS BIGINT) AS st_atime,
    CAST(fields[14] AS BIGINT) AS st_mtime, CAST(fields[15] AS BIGINT) AS st_ctime, CAST(fields[16] AS BIGINT) AS pw_fcount,
    CAST(fields[17] AS BIGINT) AS pw_dirsum
  FROM classified WHERE reason IS NULL
)
SELECT inode, parent_inode, depth, path, coalesce(extension, '') AS extension, uid, gid, st_size, st_dev, st_blocks, st_nlink, st_mode, st_atime, st_mtime, st_ctime, pw_fcount, pw_dirsum, source_file FROM fs_entries
UNION ALL
SELECT inode, parent_inode, depth, path, coalesce(extension, '') AS extension, uid, gid, st_size, st_dev, st_blocks, st_nlink, st_mode, st_atime, st_mtime, st_ctime, pw_fcount, pw_dirsum, file_name AS source_file FROM parsed
