WITH d AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE contains(line, 'Actor1CountryCode')) AS header_lines,
         count(*) FILTER (WHERE line = '' OR line = chr(13)) AS empty_lines
  FROM export_lines GROUP BY 1
),
m AS (SELECT DISTINCT file_name FROM export_files)
SELECT coalesce(d.file_name, m.file_name) AS file_name,
       coalesce(lines, 0) AS lines, coalesce(header_lines, 0) AS header_lines,
       coalesce(empty_lines, 0) AS empty_lines,
       m.file_name IS NOT NULL AS listed,
       coalesce(lines, 0) > 0 AS delivered
FROM d FULL OUTER JOIN m ON d.file_name = m.file_name
