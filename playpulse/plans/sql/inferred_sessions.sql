-- uses: staging
o AS (
    SELECT * FROM stg_game_events e
    WHERE player_id IS NOT NULL AND event_at IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM stg_sessions s WHERE s.player_id = e.player_id AND s.session_start_at <= e.event_at AND e.event_at <= s.session_end_at)
),
t AS (SELECT player_id, event_at, lag(event_at) OVER (PARTITION BY player_id ORDER BY event_at) AS before FROM (SELECT DISTINCT player_id, event_at FROM o)),
c AS (
    SELECT player_id, event_at, before IS NULL OR event_at > before + INTERVAL 30 MINUTES OR EXISTS (
               SELECT 1 FROM stg_sessions s WHERE s.player_id = t.player_id AND s.session_start_at <= s.session_end_at
                  AND s.session_start_at > t.before AND s.session_end_at < t.event_at) AS first
    FROM t
),
n AS (SELECT player_id, event_at, sum(first::INT) OVER (PARTITION BY player_id ORDER BY event_at) AS part FROM c)
SELECT player_id, min(event_at) AS session_start_at, max(event_at) AS session_end_at, count(*) AS event_rows, count(DISTINCT event_id) AS distinct_events,
       player_id IN (SELECT player_id FROM stg_sessions WHERE player_id IS NOT NULL) AS has_reported_sessions
FROM o JOIN n USING (player_id, event_at)
GROUP BY player_id, part
