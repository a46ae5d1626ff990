SELECT DISTINCT * FROM event_records
