-- uses: staging
SELECT s.session_id, s.player_id, s.session_start_at, p.first_seen_at,
       CAST(date_diff('day', CAST(s.session_start_at AS DATE), CAST(p.first_seen_at AS DATE)) AS BIGINT) AS days_before
FROM stg_sessions s JOIN stg_players p ON s.player_id = p.player_id
WHERE s.session_start_at < p.first_seen_at
