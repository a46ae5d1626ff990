WITH RECURSIVE
edges AS (
  SELECT CAST(added_at AS DATE) AS d, actor1_country AS src, actor2_country AS dst, count(*)::DOUBLE AS w
  FROM event_records
  WHERE actor1_country <> '' AND actor2_country <> '' AND actor1_country <> actor2_country
  GROUP BY ALL
),
shares AS (
  SELECT d, src, dst, w / sum(w) OVER (PARTITION BY d, src) AS p FROM edges
),
rounds(i, d, vertex, rank) AS (
  SELECT DISTINCT 0, d, src, 1.0::DOUBLE FROM shares
  UNION ALL
  SELECT r.i + 1, s.d, s.dst, sum(r.rank * s.p) * 0.85::DOUBLE + 0.15::DOUBLE
  FROM rounds r JOIN shares s ON r.d = s.d AND r.vertex = s.src
  WHERE r.i < 10
  GROUP BY r.i, s.d, s.dst
)
SELECT d AS export_day, vertex AS actor, rank FROM rounds WHERE i = 10
