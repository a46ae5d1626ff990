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
rounds(i, vertex, inflow, rank) AS (
  SELECT DISTINCT 0, src, NULL::DOUBLE, 1.0::DOUBLE FROM shares
  UNION ALL
  SELECT i + 1, dst, sum(rank * p), sum(rank * p) * 0.85::DOUBLE + 0.15::DOUBLE
  FROM rounds JOIN shares ON vertex = src
  WHERE i < 10
  GROUP BY i, dst
),
per_vertex AS (
  SELECT vertex, bool_or(i = 0) AS at_start, max(i) AS last_round FROM rounds GROUP BY vertex
)
SELECT vertex AS actor, CAST(last_round AS INTEGER) AS last_round
FROM per_vertex WHERE at_start AND last_round < 10
