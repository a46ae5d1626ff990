SELECT actor1_country AS actor1,
       coalesce(actor2_country, '') AS actor2,
       count(*) AS events,
       count(num_mentions) AS mention_rows,
       sum(num_mentions)::BIGINT AS sum_mentions
FROM event_records
WHERE actor1_country <> ''
GROUP BY 1, 2
