WITH edges AS (
  SELECT file_name, line_no, p[1] AS src, p[2] AS dst
  FROM (SELECT file_name, line_no, regexp_split_to_array(line, '\s+') AS p FROM link_lines)
  WHERE len(p) >= 2
),
d AS (SELECT DISTINCT src, dst FROM edges),
v AS (
  SELECT vertex, bool_or(o) AS sends, bool_or(NOT o) AS receives
  FROM (SELECT src AS vertex, true AS o FROM d UNION ALL SELECT dst, false FROM d)
  GROUP BY vertex
)
SELECT (SELECT count(*) FROM link_lines) AS line_count,
       (SELECT count(*) FROM link_lines) - (SELECT count(*) FROM edges) AS malformed_lines,
       (SELECT count(*) FROM edges) AS edge_rows,
       (SELECT count(*) FROM d) AS distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loop_rows,
       (SELECT count(*) FROM v) AS vertices,
       (SELECT count(*) FROM v WHERE sends AND NOT receives) AS pure_sources,
       (SELECT count(*) FROM v WHERE receives AND NOT sends) AS dead_ends
