-- uses: staging
SELECT player_id, CAST(session_start_at AS DATE) AS session_date, platform,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions_count, CAST(sum(session_duration_minutes) AS BIGINT) AS total_playtime_minutes
FROM stg_sessions GROUP BY ALL
