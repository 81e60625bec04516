-- uses: daily_mart
SELECT * FROM daily_mart
