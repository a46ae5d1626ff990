WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t,
         CASE WHEN file_name LIKE '%.CSV' THEN chr(9) ELSE ',' END AS sep
  FROM export_lines
  WHERE file_name LIKE '%.CSV'
     OR (file_name LIKE '%.csv' AND NOT contains(line, 'Actor1CountryCode'))
),
split AS (SELECT *, string_split(t, sep) AS f FROM lines),
checked AS (
  SELECT *,
    CASE
      WHEN t = '' THEN 'empty'
      WHEN len(f) <> 58 THEN 'field_count'
      WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_id'
      WHEN NOT regexp_full_match(f[2], '[0-9]{8}') OR NOT regexp_full_match(f[57], '[0-9]{8}')
        OR try_strptime(f[2], '%Y%m%d') IS NULL OR try_strptime(f[57], '%Y%m%d') IS NULL THEN 'bad_date'
      WHEN f[32] <> '' AND NOT regexp_full_match(f[32], '[0-9]+') THEN 'bad_mentions'
    END AS reason
  FROM split
)
SELECT TRY_CAST(f[1] AS BIGINT) AS global_event_id,
       strptime(f[2], '%Y%m%d')::DATE AS event_day,
       nullif(f[8], '') AS actor1_country,
       nullif(f[18], '') AS actor2_country,
       nullif(f[27], '') AS event_code,
       TRY_CAST(nullif(f[32], '') AS BIGINT) AS num_mentions,
       strptime(f[57], '%Y%m%d')::DATE AS export_day,
       nullif(f[58], '') AS source_url,
       file_name, line_no
FROM checked WHERE reason IS NULL
