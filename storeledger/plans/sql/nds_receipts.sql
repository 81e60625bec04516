-- uses: receipts
SELECT * FROM receipts
