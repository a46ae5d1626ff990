WITH stats AS (
  SELECT actor1_country AS actor,
         count(*) AS event_count,
         coalesce(sum(num_mentions)::DOUBLE, 0.0) AS sum_mentions,
         coalesce(sum(num_mentions), 0)::BIGINT AS total_mentions,
         avg(num_mentions) AS avg_mentions
  FROM event_records
  WHERE actor1_country <> ''
  GROUP BY 1
)
SELECT actor, event_count FROM stats
