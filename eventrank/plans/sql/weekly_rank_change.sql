WITH RECURSIVE
tagged AS (
  SELECT 'a' AS g, * FROM event_records
  WHERE CAST(added_at AS DATE) BETWEEN DATE '2016-11-01' AND DATE '2016-11-07'
  UNION ALL
  SELECT 'b' AS g, * FROM event_records
  WHERE CAST(added_at AS DATE) BETWEEN DATE '2016-11-08' AND DATE '2016-11-14'
),
edges AS (
  SELECT g, actor1_country AS src, actor2_country AS dst, count(*)::DOUBLE AS w
  FROM tagged
  WHERE actor1_country <> '' AND actor2_country <> '' AND actor1_country <> actor2_country
  GROUP BY ALL
),
shares AS (
  SELECT g, src, dst, w / sum(w) OVER (PARTITION BY g, src) AS p FROM edges
),
rounds(i, g, vertex, rank) AS (
  SELECT DISTINCT 0, g, src, 1.0::DOUBLE FROM shares
  UNION ALL
  SELECT r.i + 1, s.g, s.dst, sum(r.rank * s.p) * 0.85::DOUBLE + 0.15::DOUBLE
  FROM rounds r JOIN shares s ON r.g = s.g AND r.vertex = s.src
  WHERE r.i < 10
  GROUP BY r.i, s.g, s.dst
),
final AS (SELECT g, vertex, rank FROM rounds WHERE i = 10)
SELECT vertex AS actor,
       max(CASE WHEN g = 'a' THEN rank END) AS rank_a,
       max(CASE WHEN g = 'b' THEN rank END) AS rank_b,
       max(CASE WHEN g = 'b' THEN rank END) - max(CASE WHEN g = 'a' THEN rank END) AS change
FROM final GROUP BY vertex
