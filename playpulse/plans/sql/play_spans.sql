-- uses: staging
v AS (SELECT player_id, session_start_at AS s, session_end_at AS e, session_id FROM stg_sessions
      WHERE player_id IS NOT NULL AND session_start_at IS NOT NULL AND session_end_at IS NOT NULL AND session_start_at <= session_end_at),
starts AS (SELECT player_id, s, max(e) AS e FROM v GROUP BY player_id, s),
m AS (SELECT *, max(e) OVER (PARTITION BY player_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM starts),
f AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY player_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no FROM m)
SELECT v.player_id, min(v.s) AS span_start, max(v.e) AS span_end, count(*) AS session_rows, count(DISTINCT v.session_id) AS distinct_sessions
FROM v JOIN f ON v.player_id = f.player_id AND v.s = f.s
GROUP BY v.player_id, f.span_no
