WITH r AS (
  SELECT report_file, filename, modified, bytesize, duplicates,
         regexp_full_match(duplicates,
           '\[(?:(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")(?:, (?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"))*)?\]') AS ok
  FROM dup_reports
), e AS (
  SELECT filename, modified, bytesize,
         unnest(regexp_extract_all(duplicates, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"')) AS elem
  FROM r WHERE ok
), p AS (
  SELECT DISTINCT filename, modified, bytesize,
         array_to_string(list_transform(
           regexp_extract_all(substr(elem, 2, length(elem) - 2), '\\.|[^\\]+|\\$'),
           lambda t: CASE t WHEN '\\' THEN '\' WHEN '\''' THEN '''' WHEN '\"' THEN '"' WHEN '\n' THEN chr(10) ELSE t END), '') AS path
  FROM e
), pl AS (
  SELECT filename, modified, bytesize, list_sort(list(path)) AS paths FROM p GROUP BY ALL
), h AS (
  SELECT filename, modified, bytesize, count(DISTINCT report_file) AS n_reports FROM dup_reports GROUP BY ALL
)
SELECT h.filename, h.modified, h.bytesize, h.n_reports,
       CAST(len(coalesce(pl.paths, [])) AS BIGINT) AS "no",
       coalesce(pl.paths, CAST([] AS VARCHAR[])) AS paths,
       CAST(h.bytesize * (len(coalesce(pl.paths, [])) - 1) AS BIGINT) AS reclaimable_bytes
FROM h LEFT JOIN pl ON pl.filename = h.filename AND pl.modified = h.modified AND pl.bytesize = h.bytesize
