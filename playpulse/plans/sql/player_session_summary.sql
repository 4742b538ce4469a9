-- uses: staging
SELECT player_id, CAST(count(*) AS BIGINT) AS session_rows, CAST(sum(session_duration_minutes) AS BIGINT) AS total_playtime_minutes,
       CAST(avg(session_duration_minutes) AS DOUBLE) AS avg_session_duration_minutes,
       min(session_start_at) AS first_session_at, max(session_start_at) AS last_session_at,
       CAST(count(DISTINCT CAST(session_start_at AS DATE)) AS BIGINT) AS active_days
FROM stg_sessions GROUP BY player_id
