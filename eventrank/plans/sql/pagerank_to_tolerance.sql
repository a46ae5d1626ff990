WITH RECURSIVE
edges AS (
  SELECT actor1_country AS src, actor2_country AS dst, count(*)::DOUBLE AS w
  FROM event_records
  WHERE actor1_country <> '' AND actor2_country <> '' AND actor1_country <> actor2_country
  GROUP BY ALL
),
shares AS (
  SELECT src, dst, w / sum(w) OVER (PARTITION BY src) AS p FROM edges
),
rounds(i, vertex, rank) AS (
  SELECT DISTINCT 0, src, 1.0::DOUBLE FROM shares
  UNION ALL
  SELECT i + 1, dst, sum(rank * p) * 0.85::DOUBLE + 0.15::DOUBLE
  FROM rounds JOIN shares ON vertex = src
  WHERE i < 100
  GROUP BY i, dst
),
pairs AS (
  SELECT coalesce(a.i, b.i + 1) AS k, a.rank AS ra, b.rank AS rb
  FROM (SELECT * FROM rounds WHERE i >= 1) a
  FULL OUTER JOIN (SELECT * FROM rounds WHERE i < 100) b ON a.i = b.i + 1 AND a.vertex = b.vertex
),
cmp AS (
  SELECT k, bool_and(ra IS NOT NULL AND rb IS NOT NULL) AS same, max(abs(ra - rb)) AS delta
  FROM pairs GROUP BY k
),
stop AS (
  SELECT coalesce(min(k) FILTER (WHERE same AND coalesce(delta, 0) <= 1e-9), 100) AS k FROM cmp
)
SELECT vertex, rank, CAST((SELECT k FROM stop) AS INTEGER) AS rounds
FROM rounds WHERE i = (SELECT k FROM stop)
