-- uses: staging
SELECT *, round(active_players * 100.0::DOUBLE / cohort_size, 2) AS retention_rate_pct FROM cohort_sized
