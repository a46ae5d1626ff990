WITH edges AS (
  SELECT actor1_country AS src, actor2_country AS dst
  FROM event_records
  WHERE actor1_country <> '' AND actor2_country <> '' AND actor1_country <> actor2_country
)
SELECT dst AS actor, count(*) AS in_weight, count(DISTINCT src) AS senders
FROM edges
WHERE dst NOT IN (SELECT src FROM edges)
GROUP BY dst
