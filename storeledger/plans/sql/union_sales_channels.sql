-- uses: channels
SELECT * EXCLUDE (receipt_id) FROM channels
