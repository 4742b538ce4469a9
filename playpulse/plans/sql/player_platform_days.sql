-- uses: staging
SELECT player_id, CAST(session_start_at AS DATE) AS session_date, count(DISTINCT platform) AS platforms, count(*) AS sessions
FROM stg_sessions WHERE player_id IS NOT NULL AND session_start_at IS NOT NULL AND platform IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT platform) >= 2
