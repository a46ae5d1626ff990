SELECT actor1_country AS actor1, actor2_country AS actor2, date_trunc('month', event_day)::DATE AS month,
       count(*) AS events,
       count(*) FILTER (quad_class <= 2) AS cooperation_events,
       count(*) FILTER (quad_class >= 3) AS conflict_events,
       avg(goldstein) AS avg_goldstein, avg(avg_tone) AS avg_tone
FROM event_records
WHERE actor1_country <> '' AND actor2_country <> '' AND actor1_country <> actor2_country
GROUP BY 1, 2, 3
