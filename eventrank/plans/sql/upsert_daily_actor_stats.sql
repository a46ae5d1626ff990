SELECT CAST(added_at AS DATE) AS export_day, actor1_country AS actor,
       count(*) AS event_count, coalesce(sum(num_mentions), 0)::BIGINT AS sum_mentions
FROM event_records
WHERE actor1_country <> ''
GROUP BY 1, 2
