SELECT 'raw_players' AS relation, player_id AS key_value, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS rows, list_filter([CASE WHEN count(DISTINCT first_seen_at) > 1 OR (count(first_seen_at) > 0 AND count(first_seen_at) < count(*)) THEN 'first_seen_at' END, CASE WHEN count(DISTINCT country) > 1 OR (count(country) > 0 AND count(country) < count(*)) THEN 'country' END, CASE WHEN count(DISTINCT language) > 1 OR (count(language) > 0 AND count(language) < count(*)) THEN 'language' END, CASE WHEN count(DISTINCT difficulty_selected) > 1 OR (count(difficulty_selected) > 0 AND count(difficulty_selected) < count(*)) THEN 'difficulty_selected' END], lambda x: x IS NOT NULL) AS differing_columns FROM (SELECT player_id, first_seen_at, country, language, difficulty_selected, count(*) AS copies FROM raw_players WHERE player_id IS NOT NULL GROUP BY ALL) GROUP BY player_id HAVING count(*) >= 2
UNION ALL
SELECT 'raw_sessions' AS relation, session_id AS key_value, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS rows, list_filter([CASE WHEN count(DISTINCT player_id) > 1 OR (count(player_id) > 0 AND count(player_id) < count(*)) THEN 'player_id' END, CASE WHEN count(DISTINCT session_start) > 1 OR (count(session_start) > 0 AND count(session_start) < count(*)) THEN 'session_start' END, CASE WHEN count(DISTINCT session_end) > 1 OR (count(session_end) > 0 AND count(session_end) < count(*)) THEN 'session_end' END, CASE WHEN count(DISTINCT platform) > 1 OR (count(platform) > 0 AND count(platform) < count(*)) THEN 'platform' END], lambda x: x IS NOT NULL) AS differing_columns FROM (SELECT session_id, player_id, session_start, session_end, platform, count(*) AS copies FROM raw_sessions WHERE session_id IS NOT NULL GROUP BY ALL) GROUP BY session_id HAVING count(*) >= 2
UNION ALL
SELECT 'raw_game_events' AS relation, event_id AS key_value, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS rows, list_filter([CASE WHEN count(DISTINCT event_time) > 1 OR (count(event_time) > 0 AND count(event_time) < count(*)) THEN 'event_time' END, CASE WHEN count(DISTINCT player_id) > 1 OR (count(player_id) > 0 AND count(player_id) < count(*)) THEN 'player_id' END, CASE WHEN count(DISTINCT event_name) > 1 OR (count(event_name) > 0 AND count(event_name) < count(*)) THEN 'event_name' END, CASE WHEN count(DISTINCT platform) > 1 OR (count(platform) > 0 AND count(platform) < count(*)) THEN 'platform' END, CASE WHEN count(DISTINCT game_version) > 1 OR (count(game_version) > 0 AND count(game_version) < count(*)) THEN 'game_version' END, CASE WHEN count(DISTINCT properties) > 1 OR (count(properties) > 0 AND count(properties) < count(*)) THEN 'properties' END], lambda x: x IS NOT NULL) AS differing_columns FROM (SELECT event_id, event_time, player_id, event_name, platform, game_version, properties, count(*) AS copies FROM raw_game_events WHERE event_id IS NOT NULL GROUP BY ALL) GROUP BY event_id HAVING count(*) >= 2
