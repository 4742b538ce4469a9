SELECT s1.player_id, s1.session_id AS session_id_1, s2.session_id AS session_id_2,
       s1.session_start AS s1_start, s1.session_end AS s1_end, s2.session_start AS s2_start, s2.session_end AS s2_end
FROM raw_sessions s1 JOIN raw_sessions s2
  ON s1.player_id = s2.player_id AND s1.session_id < s2.session_id
 AND s1.session_start < s2.session_end AND s1.session_end > s2.session_start
