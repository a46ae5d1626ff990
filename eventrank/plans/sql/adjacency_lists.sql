WITH edges AS (
  SELECT file_name, line_no, p[1] AS src, p[2] AS dst
  FROM (SELECT file_name, line_no, regexp_split_to_array(line, '\s+') AS p FROM link_lines)
  WHERE len(p) >= 2
)
SELECT src, list_sort(list(dst)) AS neighbors FROM edges GROUP BY src
