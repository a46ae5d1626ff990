WITH counts AS (
  SELECT actor1_country AS actor, added_at::DATE AS export_day, count(*) AS events
  FROM event_records WHERE actor1_country <> '' GROUP BY 1, 2
),
compared AS (
  SELECT c.actor, c.export_day, c.events, coalesce(sum(b.events), 0) / 7.0::DOUBLE AS baseline
  FROM counts c LEFT JOIN counts b
    ON b.actor = c.actor AND b.export_day BETWEEN c.export_day - 7 AND c.export_day - 1
  GROUP BY 1, 2, 3
)
SELECT * FROM compared
WHERE events >= 5 AND events >= 2 * baseline
  AND export_day >= (SELECT min(added_at::DATE) + 7 FROM event_records)
