WITH cells AS (
  SELECT actor1_country AS code FROM event_records
  UNION ALL SELECT actor2_country FROM event_records
  UNION ALL SELECT action_country FROM event_records
)
SELECT code, count(*) AS occurrences
FROM cells
WHERE code <> '' AND code NOT IN (SELECT country_code FROM countries)
GROUP BY code
