SELECT actor1_country AS src, count(*) AS out_degree
FROM event_records
WHERE actor1_country <> '' AND actor2_country <> '' AND actor1_country <> actor2_country
GROUP BY 1
