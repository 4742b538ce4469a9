-- uses: staging
members AS (
    SELECT CAST(first_seen_at AS DATE) AS cohort_date, country_code, difficulty_selected, count(DISTINCT player_id) AS cohort_size
    FROM stg_players WHERE first_seen_at IS NOT NULL GROUP BY ALL
)
SELECT g.cohort_date, g.country_code, g.difficulty_selected, g.days_since_cohort, g.active_players,
       CAST(m.cohort_size AS BIGINT) AS cohort_size, round(g.active_players * 100.0::DOUBLE / m.cohort_size, 2) AS retention_rate_pct
FROM cohort_grid g JOIN members m
  ON g.cohort_date IS NOT DISTINCT FROM m.cohort_date AND g.country_code IS NOT DISTINCT FROM m.country_code
 AND g.difficulty_selected IS NOT DISTINCT FROM m.difficulty_selected
