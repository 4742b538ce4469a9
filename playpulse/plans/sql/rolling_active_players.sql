-- uses: staging
days AS (SELECT DISTINCT player_id, CAST(session_start_at AS DATE) AS d FROM stg_sessions WHERE player_id IS NOT NULL AND session_start_at IS NOT NULL),
counts AS (
    SELECT t.d AS activity_date,
           count(DISTINCT x.player_id) FILTER (x.d = t.d) AS daily_players,
           count(DISTINCT x.player_id) FILTER (x.d > t.d - 7) AS weekly_players,
           count(DISTINCT x.player_id) AS monthly_players
    FROM (SELECT DISTINCT d FROM days) t JOIN days x ON x.d <= t.d AND x.d > t.d - 30
    GROUP BY t.d
)
SELECT *, round(daily_players * 100.0::DOUBLE / monthly_players, 2) AS stickiness_pct FROM counts
