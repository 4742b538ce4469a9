-- uses: staging
SELECT relation, check_kind, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'stg_players' AS relation, 'unique' AS check_kind, 'player_id' AS column_name, CAST((SELECT count(*) FROM (SELECT player_id FROM stg_players WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_players' AS relation, 'not_null' AS check_kind, 'player_id' AS column_name, CAST((SELECT count(*) FROM stg_players WHERE player_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_players' AS relation, 'not_null' AS check_kind, 'first_seen_at' AS column_name, CAST((SELECT count(*) FROM stg_players WHERE first_seen_at IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_players' AS relation, 'not_null' AS check_kind, 'country_code' AS column_name, CAST((SELECT count(*) FROM stg_players WHERE country_code IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_players' AS relation, 'not_null' AS check_kind, 'language_code' AS column_name, CAST((SELECT count(*) FROM stg_players WHERE language_code IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_players' AS relation, 'not_null' AS check_kind, 'difficulty_selected' AS column_name, CAST((SELECT count(*) FROM stg_players WHERE difficulty_selected IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_players' AS relation, 'accepted_values' AS check_kind, 'country_code' AS column_name, CAST((SELECT count(DISTINCT country_code) FROM stg_players WHERE country_code IS NOT NULL AND country_code NOT IN ('US', 'PL', 'DE', 'FR', 'ES', 'BY')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_players' AS relation, 'accepted_values' AS check_kind, 'language_code' AS column_name, CAST((SELECT count(DISTINCT language_code) FROM stg_players WHERE language_code IS NOT NULL AND language_code NOT IN ('en', 'pl', 'de', 'fr', 'es', 'be')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_players' AS relation, 'accepted_values' AS check_kind, 'difficulty_selected' AS column_name, CAST((SELECT count(DISTINCT difficulty_selected) FROM stg_players WHERE difficulty_selected IS NOT NULL AND difficulty_selected NOT IN ('easy', 'normal', 'hard', 'grounded')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sessions' AS relation, 'unique' AS check_kind, 'session_id' AS column_name, CAST((SELECT count(*) FROM (SELECT session_id FROM stg_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sessions' AS relation, 'not_null' AS check_kind, 'session_id' AS column_name, CAST((SELECT count(*) FROM stg_sessions WHERE session_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sessions' AS relation, 'not_null' AS check_kind, 'player_id' AS column_name, CAST((SELECT count(*) FROM stg_sessions WHERE player_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sessions' AS relation, 'not_null' AS check_kind, 'session_start_at' AS column_name, CAST((SELECT count(*) FROM stg_sessions WHERE session_start_at IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sessions' AS relation, 'not_null' AS check_kind, 'session_end_at' AS column_name, CAST((SELECT count(*) FROM stg_sessions WHERE session_end_at IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sessions' AS relation, 'not_null' AS check_kind, 'platform' AS column_name, CAST((SELECT count(*) FROM stg_sessions WHERE platform IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sessions' AS relation, 'not_null' AS check_kind, 'session_duration_minutes' AS column_name, CAST((SELECT count(*) FROM stg_sessions WHERE session_duration_minutes IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sessions' AS relation, 'accepted_values' AS check_kind, 'platform' AS column_name, CAST((SELECT count(DISTINCT platform) FROM stg_sessions WHERE platform IS NOT NULL AND platform NOT IN ('ps5', 'pc')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sessions' AS relation, 'relationships' AS check_kind, 'player_id' AS column_name, CAST((SELECT count(*) FROM stg_sessions c WHERE c.player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_players p WHERE p.player_id = c.player_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_sessions' AS relation, 'accepted_range' AS check_kind, 'session_duration_minutes' AS column_name, CAST((SELECT count(*) FROM stg_sessions WHERE session_duration_minutes IS NOT NULL AND (session_duration_minutes < 0)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_game_events' AS relation, 'unique' AS check_kind, 'event_id' AS column_name, CAST((SELECT count(*) FROM (SELECT event_id FROM stg_game_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_game_events' AS relation, 'not_null' AS check_kind, 'event_id' AS column_name, CAST((SELECT count(*) FROM stg_game_events WHERE event_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_game_events' AS relation, 'not_null' AS check_kind, 'event_at' AS column_name, CAST((SELECT count(*) FROM stg_game_events WHERE event_at IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_game_events' AS relation, 'not_null' AS check_kind, 'player_id' AS column_name, CAST((SELECT count(*) FROM stg_game_events WHERE player_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_game_events' AS relation, 'not_null' AS check_kind, 'event_name' AS column_name, CAST((SELECT count(*) FROM stg_game_events WHERE event_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_game_events' AS relation, 'accepted_values' AS check_kind, 'event_name' AS column_name, CAST((SELECT count(DISTINCT event_name) FROM stg_game_events WHERE event_name IS NOT NULL AND event_name NOT IN ('game_started', 'chapter_started', 'checkpoint_reached', 'enemy_killed', 'player_died', 'item_crafted', 'chapter_completed', 'game_closed')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_game_events' AS relation, 'accepted_values' AS check_kind, 'platform' AS column_name, CAST((SELECT count(DISTINCT platform) FROM stg_game_events WHERE platform IS NOT NULL AND platform NOT IN ('ps5', 'pc')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_game_events' AS relation, 'relationships' AS check_kind, 'player_id' AS column_name, CAST((SELECT count(*) FROM stg_game_events c WHERE c.player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_players p WHERE p.player_id = c.player_id)) AS BIGINT) AS failures
)
