-- uses: staging
SELECT session_id, CAST(count(*) AS BIGINT) AS total_events, CAST(count(DISTINCT event_name) AS BIGINT) AS unique_event_types,
       CAST(count(*) FILTER (WHERE event_name = 'player_died') AS BIGINT) AS deaths_count,
       CAST(count(*) FILTER (WHERE event_name = 'enemy_killed') AS BIGINT) AS enemies_killed,
       CAST(count(*) FILTER (WHERE event_name = 'chapter_completed') AS BIGINT) AS chapters_completed,
       min(event_at) AS first_event_at, max(event_at) AS last_event_at
FROM pairs GROUP BY session_id
