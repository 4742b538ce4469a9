-- uses: staging
SELECT CAST(event_at AS DATE) AS event_date, game_version, count(DISTINCT player_id) AS active_players, count(*) AS events
FROM stg_game_events GROUP BY ALL
