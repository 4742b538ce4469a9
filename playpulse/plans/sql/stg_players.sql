-- uses: staging
SELECT * FROM stg_players
