-- uses: staging
counts AS (SELECT player_id, count(*) AS events FROM stg_game_events WHERE player_id IS NOT NULL GROUP BY 1),
top AS (SELECT player_id, events, row_number() OVER (ORDER BY events DESC, player_id) AS rank FROM counts ORDER BY events DESC, player_id LIMIT 100)
SELECT t.player_id, CAST(t.rank AS BIGINT) AS rank, t.events,
       (SELECT count(*) FROM stg_sessions s WHERE s.player_id = t.player_id) AS sessions,
       EXISTS (SELECT 1 FROM stg_players p WHERE p.player_id = t.player_id) AS known_player,
       t.events / (SELECT count(*) FROM stg_game_events) * 100 AS share_pct
FROM top t
