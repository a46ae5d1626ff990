WITH RECURSIVE
edges AS (
  SELECT DISTINCT actor1_country AS src, actor2_country AS dst
  FROM event_records
  WHERE actor1_country <> '' AND actor2_country <> ''
),
shares AS (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS p FROM edges
),
rounds(i, vertex, rank) AS (
  SELECT DISTINCT 0, src, 1.0::DOUBLE FROM shares
  UNION ALL
  SELECT i + 1, dst, sum(rank * p) * 0.85::DOUBLE + 0.15::DOUBLE
  FROM rounds JOIN shares ON vertex = src
  WHERE i < 10
  GROUP BY i, dst
)
SELECT vertex, rank FROM rounds WHERE i = 10
