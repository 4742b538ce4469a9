-- uses: staging
SELECT 'raw_players' AS relation, 'difficulty_selected' AS column_name, difficulty_selected AS value, count(*) AS rows FROM raw_players WHERE difficulty_selected NOT IN ('easy', 'normal', 'hard', 'grounded') GROUP BY 3
UNION ALL SELECT 'stg_players', 'country_code', country_code, count(*) FROM stg_players WHERE country_code NOT IN ('US', 'PL', 'DE', 'FR', 'ES', 'BY') GROUP BY 3
UNION ALL SELECT 'stg_players', 'language_code', language_code, count(*) FROM stg_players WHERE language_code NOT IN ('en', 'pl', 'de', 'fr', 'es', 'be') GROUP BY 3
UNION ALL SELECT 'stg_players', 'difficulty_selected', difficulty_selected, count(*) FROM stg_players WHERE difficulty_selected NOT IN ('easy', 'normal', 'hard', 'grounded') GROUP BY 3
UNION ALL SELECT 'raw_sessions', 'platform', platform, count(*) FROM raw_sessions WHERE platform NOT IN ('ps5', 'pc') GROUP BY 3
UNION ALL SELECT 'stg_sessions', 'platform', platform, count(*) FROM stg_sessions WHERE platform NOT IN ('ps5', 'pc') GROUP BY 3
UNION ALL SELECT 'raw_game_events', 'event_name', event_name, count(*) FROM raw_game_events WHERE event_name NOT IN ('game_started', 'chapter_started', 'checkpoint_reached', 'enemy_killed', 'player_died', 'item_crafted', 'chapter_completed', 'game_closed') GROUP BY 3
UNION ALL SELECT 'raw_game_events', 'platform', platform, count(*) FROM raw_game_events WHERE platform NOT IN ('ps5', 'pc') GROUP BY 3
UNION ALL SELECT 'stg_game_events', 'event_name', event_name, count(*) FROM stg_game_events WHERE event_name NOT IN ('game_started', 'chapter_started', 'checkpoint_reached', 'enemy_killed', 'player_died', 'item_crafted', 'chapter_completed', 'game_closed') GROUP BY 3
UNION ALL SELECT 'stg_game_events', 'platform', platform, count(*) FROM stg_game_events WHERE platform NOT IN ('ps5', 'pc') GROUP BY 3
