-- uses: staging
SELECT CAST(event_at AS DATE) AS event_date, event_name, platform, count(*) AS events, count(DISTINCT event_id) AS distinct_events, count(DISTINCT player_id) AS players
FROM stg_game_events GROUP BY ALL
