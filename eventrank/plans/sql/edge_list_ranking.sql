WITH RECURSIVE edges AS (
  SELECT file_name, line_no, p[1] AS src, p[2] AS dst
  FROM (SELECT file_name, line_no, regexp_split_to_array(line, '\s+') AS p FROM link_lines)
  WHERE len(p) >= 2
),
d AS (SELECT DISTINCT src, dst FROM edges),
shares AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS p FROM d),
rounds(i, vertex, rank) AS (
  SELECT DISTINCT 0, src, 1.0::DOUBLE FROM shares
  UNION ALL
  SELECT i + 1, dst, sum(rank * p) * 0.85::DOUBLE + 0.15::DOUBLE
  FROM rounds JOIN shares ON vertex = src
  WHERE i < 10
  GROUP BY i, dst
)
SELECT vertex, rank FROM rounds WHERE i = 10
