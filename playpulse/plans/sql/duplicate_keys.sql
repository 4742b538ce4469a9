-- uses: staging
SELECT 'raw_players' AS relation, player_id AS key_value, count(*) AS occurrences FROM raw_players WHERE player_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'stg_players', player_id, count(*) FROM stg_players WHERE player_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'raw_sessions', session_id, count(*) FROM raw_sessions WHERE session_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'stg_sessions', session_id, count(*) FROM stg_sessions WHERE session_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'raw_game_events', event_id, count(*) FROM raw_game_events WHERE event_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'stg_game_events', event_id, count(*) FROM stg_game_events WHERE event_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
