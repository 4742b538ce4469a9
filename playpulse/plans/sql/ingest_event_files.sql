-- uses: staging
SELECT * FROM landed
