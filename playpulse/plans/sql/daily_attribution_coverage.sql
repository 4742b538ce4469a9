-- uses: staging
SELECT CAST(e.event_at AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stg_sessions s WHERE s.player_id = e.player_id
                                      AND s.session_start_at <= e.event_at AND e.event_at <= s.session_end_at)) AS attributed_events,
       round(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stg_sessions s WHERE s.player_id = e.player_id
                                            AND s.session_start_at <= e.event_at AND e.event_at <= s.session_end_at)) / count(*) * 100, 2) AS attributed_pct
FROM stg_game_events e
GROUP BY 1
