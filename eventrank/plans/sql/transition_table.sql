WITH edges AS (
  SELECT actor1_country AS src, actor2_country AS dst, count(*) AS weight
  FROM event_records
  WHERE actor1_country <> '' AND actor2_country <> '' AND actor1_country <> actor2_country
  GROUP BY ALL
)
SELECT src, dst, weight, weight::DOUBLE / sum(weight) OVER (PARTITION BY src) AS share FROM edges
