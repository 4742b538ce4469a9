-- uses: staging
SELECT 'raw_sessions' AS relation, session_id AS row_id, player_id FROM raw_sessions c WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_players p WHERE p.player_id = c.player_id)
UNION ALL SELECT 'raw_game_events', event_id, player_id FROM raw_game_events c WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_players p WHERE p.player_id = c.player_id)
UNION ALL SELECT 'stg_sessions', session_id, player_id FROM stg_sessions c WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_players p WHERE p.player_id = c.player_id)
UNION ALL SELECT 'stg_game_events', event_id, player_id FROM stg_game_events c WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_players p WHERE p.player_id = c.player_id)
