-- uses: staging
SELECT * FROM active_dates
