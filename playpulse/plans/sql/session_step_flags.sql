-- uses: staging
-- The names of the events inside each session row.
named AS (
    SELECT s.*, coalesce(hits.names, []) AS names
    FROM (SELECT session_id, player_id, session_start_at, session_end_at, platform, session_duration_minutes, count(*) AS copies
          FROM stg_sessions GROUP BY ALL) s
    LEFT JOIN LATERAL (
        SELECT list(event_name) AS names FROM stg_game_events
        WHERE player_id = s.player_id AND event_at BETWEEN s.session_start_at AND s.session_end_at
    ) hits ON true
)
SELECT session_id, player_id, session_start_at, session_end_at, platform, session_duration_minutes,
       CAST(list_contains(names, 'game_started') AS INTEGER) AS has_game_started,
       CAST(list_contains(names, 'chapter_started') AS INTEGER) AS has_chapter_started,
       CAST(list_contains(names, 'checkpoint_reached') AS INTEGER) AS has_checkpoint_reached,
       CAST(list_contains(names, 'chapter_completed') AS INTEGER) AS has_chapter_completed,
       CAST(list_contains(names, 'game_closed') AS INTEGER) AS has_game_closed,
       CAST(copies * len(list_filter(names, lambda n: n = 'game_started')) AS BIGINT) AS game_started_count,
       CAST(copies * len(list_filter(names, lambda n: n = 'chapter_started')) AS BIGINT) AS chapters_started_count,
       CAST(copies * len(list_filter(names, lambda n: n = 'checkpoint_reached')) AS BIGINT) AS checkpoints_reached_count,
       CAST(copies * len(list_filter(names, lambda n: n = 'chapter_completed')) AS BIGINT) AS chapters_completed_count
FROM named
