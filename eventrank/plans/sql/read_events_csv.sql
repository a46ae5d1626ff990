WITH lines AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM export_lines WHERE file_name LIKE '%.csv' AND NOT contains(line, 'Actor1CountryCode')),
parsed AS (
  SELECT file_name, line_no, f[8] AS actor1, f[18] AS actor2,
         CASE WHEN len(f) >= 32 AND regexp_full_match(trim(f[32]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(f[32]) AS DOUBLE) END AS mentions
  FROM lines
  WHERE len(f) >= 18
)
SELECT * FROM parsed
