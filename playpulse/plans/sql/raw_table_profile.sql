SELECT 'raw_players' AS relation, (SELECT count(*) FROM raw_players) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_players)) AS distinct_rows,
       (SELECT count(DISTINCT player_id) FROM raw_players) AS distinct_keys,
       (SELECT count(*) FROM raw_players WHERE player_id IS NULL) AS null_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM raw_players WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) >= 2)) AS rows_sharing_key
UNION ALL
SELECT 'raw_sessions', (SELECT count(*) FROM raw_sessions), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sessions)),
       (SELECT count(DISTINCT session_id) FROM raw_sessions), (SELECT count(*) FROM raw_sessions WHERE session_id IS NULL),
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM raw_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) >= 2))
UNION ALL
SELECT 'raw_game_events', (SELECT count(*) FROM raw_game_events), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_game_events)),
       (SELECT count(DISTINCT event_id) FROM raw_game_events), (SELECT count(*) FROM raw_game_events WHERE event_id IS NULL),
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM raw_game_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2))
UNION ALL
SELECT 'raw_event_files', (SELECT count(*) FROM raw_event_files), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_event_files)),
       (SELECT count(*) FROM (SELECT DISTINCT file_name, line_number FROM raw_event_files WHERE file_name IS NOT NULL AND line_number IS NOT NULL)),
       (SELECT count(*) FROM raw_event_files WHERE file_name IS NULL OR line_number IS NULL),
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM raw_event_files WHERE file_name IS NOT NULL AND line_number IS NOT NULL GROUP BY file_name, line_number HAVING count(*) >= 2))
