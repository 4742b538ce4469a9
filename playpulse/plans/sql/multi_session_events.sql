-- uses: staging
ev AS (SELECT row_number() OVER () AS rid, * FROM stg_game_events),
per_row AS (
    SELECT ev.rid, count(DISTINCT s.session_id) AS sc, first(s.session_id ORDER BY s.session_start_at, s.session_id) AS es
    FROM ev JOIN stg_sessions s ON s.player_id = ev.player_id AND s.session_start_at <= ev.event_at AND ev.event_at <= s.session_end_at
    WHERE s.session_id IS NOT NULL
    GROUP BY ev.rid
)
SELECT ev.event_id, ev.player_id, ev.event_at, CAST(per_row.sc AS BIGINT) AS session_count, per_row.es AS earliest_session_id
FROM ev JOIN per_row ON ev.rid = per_row.rid WHERE per_row.sc >= 2
