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
stats AS (
  SELECT actor1_country AS actor,
         count(*) AS event_count,
         coalesce(sum(num_mentions)::DOUBLE, 0.0) AS sum_mentions,
         coalesce(sum(num_mentions), 0)::BIGINT AS total_mentions,
         avg(num_mentions) AS avg_mentions
  FROM event_records
  WHERE actor1_country <> ''
  GROUP BY 1
)
SELECT vertex AS actor, rank, event_count, sum_mentions, total_mentions, avg_mentions
FROM rounds JOIN stats ON vertex = actor
WHERE i = 10
