-- uses: staging
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_name DESC, line_number DESC) AS rn
                   FROM landed WHERE event_id IS NOT NULL) WHERE rn = 1
)
SELECT event_id, event_time, player_id, event_name, platform, game_version, properties FROM raw_game_events r
WHERE r.event_id IS NULL OR r.event_id NOT IN (SELECT event_id FROM landed WHERE event_id IS NOT NULL)
UNION ALL SELECT event_id, event_time, player_id, event_name, platform, game_version, properties FROM latest
UNION ALL SELECT event_id, event_time, player_id, event_name, platform, game_version, properties FROM landed WHERE event_id IS NULL
