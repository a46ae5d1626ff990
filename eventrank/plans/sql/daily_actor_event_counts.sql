SELECT actor1_country AS actor, event_day,
       count(*) AS event_count, coalesce(sum(num_mentions), 0)::BIGINT AS mention_sum
FROM event_records
WHERE actor1_country <> ''
GROUP BY 1, 2
