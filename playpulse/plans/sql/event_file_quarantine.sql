-- uses: staging
SELECT * FROM quarantine
