-- uses: valid_pings
SELECT DISTINCT * FROM valid_pings
