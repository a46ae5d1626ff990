WITH RECURSIVE lines AS (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM export_lines WHERE file_name LIKE '%.CSV'),
parsed AS (
  SELECT file_name, line_no, f[8] AS actor1, f[18] AS actor2,
         CASE WHEN len(f) >= 32 AND regexp_full_match(trim(f[32]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(f[32]) AS DOUBLE) END AS mentions
  FROM lines
  WHERE len(f) >= 32 AND NOT (f[8] <> '' AND NOT coalesce(regexp_full_match(trim(f[32]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false))
),
edges AS (
  SELECT actor1 AS src, actor2 AS dst, count(*)::DOUBLE AS w
  FROM parsed
  WHERE actor1 <> '' AND actor2 <> '' AND actor1 <> actor2
  GROUP BY ALL
),
shares AS (SELECT src, dst, w / sum(w) OVER (PARTITION BY src) AS p FROM edges),
rounds(i, vertex, rank) AS (
  SELECT DISTINCT 0, src, 1.0::DOUBLE FROM shares
  UNION ALL
  SELECT i + 1, dst, sum(rank * p) * 0.85::DOUBLE + 0.15::DOUBLE
  FROM rounds JOIN shares ON vertex = src
  WHERE i < 10
  GROUP BY i, dst
),
stats AS (SELECT actor1 AS actor, count(*) AS event_count FROM parsed WHERE actor1 <> '' GROUP BY 1)
SELECT vertex AS actor, rank, event_count FROM rounds JOIN stats ON vertex = actor WHERE i = 10
