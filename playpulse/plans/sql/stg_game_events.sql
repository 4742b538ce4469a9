-- uses: staging
SELECT * FROM stg_game_events
