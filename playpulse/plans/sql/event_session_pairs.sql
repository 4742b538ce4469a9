-- uses: staging
SELECT * FROM pairs
