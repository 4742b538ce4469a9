-- uses: staging
SELECT s.* FROM stg_sessions s
WHERE NOT EXISTS (SELECT 1 FROM stg_game_events e WHERE s.player_id = e.player_id AND s.session_start_at <= e.event_at AND e.event_at <= s.session_end_at)
