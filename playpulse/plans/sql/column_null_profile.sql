SELECT 'raw_players' AS relation, 'player_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE player_id IS NULL) AS null_rows, count(*) FILTER (WHERE player_id = '') AS empty_rows, count(*) FILTER (WHERE player_id IS NOT NULL AND regexp_full_match(player_id, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE player_id IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_players
UNION ALL
SELECT 'raw_players' AS relation, 'first_seen_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE first_seen_at IS NULL) AS null_rows, count(*) FILTER (WHERE first_seen_at = '') AS empty_rows, count(*) FILTER (WHERE first_seen_at IS NOT NULL AND regexp_full_match(first_seen_at, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE first_seen_at IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_players
UNION ALL
SELECT 'raw_players' AS relation, 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS null_rows, count(*) FILTER (WHERE country = '') AS empty_rows, count(*) FILTER (WHERE country IS NOT NULL AND regexp_full_match(country, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE country IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_players
UNION ALL
SELECT 'raw_players' AS relation, 'language' AS column_name, count(*) AS rows, count(*) FILTER (WHERE language IS NULL) AS null_rows, count(*) FILTER (WHERE language = '') AS empty_rows, count(*) FILTER (WHERE language IS NOT NULL AND regexp_full_match(language, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE language IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_players
UNION ALL
SELECT 'raw_players' AS relation, 'difficulty_selected' AS column_name, count(*) AS rows, count(*) FILTER (WHERE difficulty_selected IS NULL) AS null_rows, count(*) FILTER (WHERE difficulty_selected = '') AS empty_rows, count(*) FILTER (WHERE difficulty_selected IS NOT NULL AND regexp_full_match(difficulty_selected, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE difficulty_selected IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_players
UNION ALL
SELECT 'raw_sessions' AS relation, 'session_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_id IS NULL) AS null_rows, count(*) FILTER (WHERE session_id = '') AS empty_rows, count(*) FILTER (WHERE session_id IS NOT NULL AND regexp_full_match(session_id, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE session_id IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_sessions
UNION ALL
SELECT 'raw_sessions' AS relation, 'player_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE player_id IS NULL) AS null_rows, count(*) FILTER (WHERE player_id = '') AS empty_rows, count(*) FILTER (WHERE player_id IS NOT NULL AND regexp_full_match(player_id, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE player_id IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_sessions
UNION ALL
SELECT 'raw_sessions' AS relation, 'session_start' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_start IS NULL) AS null_rows, count(*) FILTER (WHERE session_start = '') AS empty_rows, count(*) FILTER (WHERE session_start IS NOT NULL AND regexp_full_match(session_start, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE session_start IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_sessions
UNION ALL
SELECT 'raw_sessions' AS relation, 'session_end' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_end IS NULL) AS null_rows, count(*) FILTER (WHERE session_end = '') AS empty_rows, count(*) FILTER (WHERE session_end IS NOT NULL AND regexp_full_match(session_end, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE session_end IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_sessions
UNION ALL
SELECT 'raw_sessions' AS relation, 'platform' AS column_name, count(*) AS rows, count(*) FILTER (WHERE platform IS NULL) AS null_rows, count(*) FILTER (WHERE platform = '') AS empty_rows, count(*) FILTER (WHERE platform IS NOT NULL AND regexp_full_match(platform, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE platform IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_sessions
UNION ALL
SELECT 'raw_game_events' AS relation, 'event_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE event_id IS NULL) AS null_rows, count(*) FILTER (WHERE event_id = '') AS empty_rows, count(*) FILTER (WHERE event_id IS NOT NULL AND regexp_full_match(event_id, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE event_id IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_game_events
UNION ALL
SELECT 'raw_game_events' AS relation, 'event_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE event_time IS NULL) AS null_rows, count(*) FILTER (WHERE event_time = '') AS empty_rows, count(*) FILTER (WHERE event_time IS NOT NULL AND regexp_full_match(event_time, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE event_time IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_game_events
UNION ALL
SELECT 'raw_game_events' AS relation, 'player_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE player_id IS NULL) AS null_rows, count(*) FILTER (WHERE player_id = '') AS empty_rows, count(*) FILTER (WHERE player_id IS NOT NULL AND regexp_full_match(player_id, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE player_id IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_game_events
UNION ALL
SELECT 'raw_game_events' AS relation, 'event_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE event_name IS NULL) AS null_rows, count(*) FILTER (WHERE event_name = '') AS empty_rows, count(*) FILTER (WHERE event_name IS NOT NULL AND regexp_full_match(event_name, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE event_name IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_game_events
UNION ALL
SELECT 'raw_game_events' AS relation, 'platform' AS column_name, count(*) AS rows, count(*) FILTER (WHERE platform IS NULL) AS null_rows, count(*) FILTER (WHERE platform = '') AS empty_rows, count(*) FILTER (WHERE platform IS NOT NULL AND regexp_full_match(platform, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE platform IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_game_events
UNION ALL
SELECT 'raw_game_events' AS relation, 'game_version' AS column_name, count(*) AS rows, count(*) FILTER (WHERE game_version IS NULL) AS null_rows, count(*) FILTER (WHERE game_version = '') AS empty_rows, count(*) FILTER (WHERE game_version IS NOT NULL AND regexp_full_match(game_version, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE game_version IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_game_events
UNION ALL
SELECT 'raw_game_events' AS relation, 'properties' AS column_name, count(*) AS rows, count(*) FILTER (WHERE properties IS NULL) AS null_rows, count(*) FILTER (WHERE properties = '') AS empty_rows, count(*) FILTER (WHERE properties IS NOT NULL AND regexp_full_match(properties, '[ \t\n\r\f\v]*')) AS blank_rows, round(count(*) FILTER (WHERE properties IS NULL) * 100.0::DOUBLE / count(*), 2) AS null_pct FROM raw_game_events
