WITH r AS (
  SELECT report_file, filename, modified, bytesize, duplicates,
         regexp_full_match(duplicates,
           '\[(?:(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")(?:, (?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"))*)?\]') AS ok
  FROM dup_reports
), e AS (
  SELECT report_file, filename, modified, bytesize,
         regexp_extract_all(duplicates, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"') AS elems
  FROM r WHERE ok
), u AS (
  SELECT report_file, filename, modified, bytesize,
         CAST(generate_subscripts(elems, 1) AS INTEGER) AS position, unnest(elems) AS elem
  FROM e
)
SELECT report_file, filename, modified, bytesize, position,
       array_to_string(list_transform(
         regexp_extract_all(substr(elem, 2, length(elem) - 2), '\\.|[^\\]+|\\$'),
         lambda t: CASE t WHEN '\\' THEN '\' WHEN '\''' THEN '''' WHEN '\"' THEN '"' WHEN '\n' THEN chr(10) ELSE t END), '') AS path
FROM u
