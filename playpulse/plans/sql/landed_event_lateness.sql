-- uses: staging
SELECT CAST(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS upload_date,
       CAST(date_diff('day', CAST(CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN try_cast(regexp_replace(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS DATE),
             CAST(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS BIGINT) AS lag_days,
       count(*) AS events
FROM landed GROUP BY 1, 2
