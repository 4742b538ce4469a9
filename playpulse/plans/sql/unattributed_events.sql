-- uses: staging
SELECT e.event_id, e.player_id, e.event_at, e.event_name,
       CASE WHEN e.event_at IS NULL THEN 'missing_time'
            WHEN e.player_id IS NULL THEN 'missing_player'
            WHEN NOT EXISTS (SELECT 1 FROM stg_sessions s WHERE s.player_id = e.player_id) THEN 'player_without_sessions'
            ELSE 'outside_sessions' END AS reason
FROM stg_game_events e
WHERE NOT EXISTS (SELECT 1 FROM stg_sessions s WHERE s.player_id = e.player_id AND s.session_start_at <= e.event_at AND e.event_at <= s.session_end_at)
