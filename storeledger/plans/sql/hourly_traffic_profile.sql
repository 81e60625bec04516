-- uses: receipts
SELECT s.format, CAST(isodow(r.sold_at) AS INTEGER) AS iso_weekday, CAST(hour(r.sold_at) AS INTEGER) AS hour,
       count(*) AS n_receipts, CAST(sum(receipt_total) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(receipt_total) AS DOUBLE) / count(*) AS avg_receipt_value
FROM receipts r LEFT JOIN shops s ON r.shop_code = s.shop_code GROUP BY ALL
