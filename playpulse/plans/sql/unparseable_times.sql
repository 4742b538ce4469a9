-- uses: staging
SELECT 'raw_players' AS relation, 'first_seen_at' AS column_name, r.player_id AS row_id, r.first_seen_at AS raw_value
FROM raw_players r WHERE r.first_seen_at IS NOT NULL AND NOT (regexp_full_match(r.first_seen_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
  AND try_cast(regexp_replace(r.first_seen_at, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_sessions', 'session_start', r.session_id, r.session_start
FROM raw_sessions r WHERE r.session_start IS NOT NULL AND NOT (regexp_full_match(r.session_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
  AND try_cast(regexp_replace(r.session_start, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_sessions', 'session_end', r.session_id, r.session_end
FROM raw_sessions r WHERE r.session_end IS NOT NULL AND NOT (regexp_full_match(r.session_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
  AND try_cast(regexp_replace(r.session_end, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_game_events', 'event_time', r.event_id, r.event_time
FROM raw_game_events r WHERE r.event_time IS NOT NULL AND NOT (regexp_full_match(r.event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
  AND try_cast(regexp_replace(r.event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL)
