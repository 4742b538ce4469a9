-- uses: staging
v AS (SELECT player_id, session_start_at AS s, session_end_at AS e FROM stg_sessions
      WHERE player_id IS NOT NULL AND session_start_at IS NOT NULL AND session_end_at IS NOT NULL AND session_start_at <= session_end_at),
starts AS (SELECT player_id, s, max(e) AS e FROM v GROUP BY player_id, s),
m AS (SELECT *, max(e) OVER (PARTITION BY player_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM starts),
f AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY player_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no FROM m),
spans AS (SELECT player_id, span_no, min(s) AS span_start, max(e) AS span_end FROM f GROUP BY player_id, span_no),
gaps AS (SELECT a.player_id, (epoch_us(b.span_start) - epoch_us(a.span_end)) // 1000000 AS g
         FROM spans a JOIN spans b ON a.player_id = b.player_id AND b.span_no = a.span_no + 1),
classed AS (
    SELECT player_id,
           CASE WHEN g < 60 THEN 'under 1 minute' WHEN g < 300 THEN '1 to 5 minutes' WHEN g < 1800 THEN '5 to 30 minutes'
                WHEN g < 7200 THEN '30 minutes to 2 hours' WHEN g < 43200 THEN '2 to 12 hours' WHEN g < 86400 THEN '12 to 24 hours'
                WHEN g < 604800 THEN '1 to 7 days' ELSE '7 days or more' END AS gap_class,
           CASE WHEN g < 60 THEN 1 WHEN g < 300 THEN 2 WHEN g < 1800 THEN 3 WHEN g < 7200 THEN 4 WHEN g < 43200 THEN 5
                WHEN g < 86400 THEN 6 WHEN g < 604800 THEN 7 ELSE 8 END AS class_order
    FROM gaps
)
SELECT gap_class, CAST(class_order AS INTEGER) AS class_order, count(*) AS gaps, count(DISTINCT player_id) AS players,
       round(count(*) * 100.0::DOUBLE / (SELECT count(*) FROM gaps), 2) AS share_pct
FROM classed GROUP BY 1, 2
