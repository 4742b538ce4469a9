-- uses: staging
SELECT * FROM stg_sessions
