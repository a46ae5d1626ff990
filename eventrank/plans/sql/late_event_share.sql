SELECT CAST(added_at AS DATE) AS export_day,
       count(*) AS events,
       count(*) FILTER (WHERE CAST(added_at AS DATE) - event_day > 1) AS late_events,
       (count(*) FILTER (WHERE CAST(added_at AS DATE) - event_day > 1))::DOUBLE / count(*) AS late_share
FROM event_records
GROUP BY 1
