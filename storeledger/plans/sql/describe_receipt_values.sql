-- uses: receipts
SELECT s.format, count(*) AS n_receipts, avg(CAST(receipt_total AS DOUBLE)) AS mean, stddev_samp(CAST(receipt_total AS DOUBLE)) AS stddev,
       CAST(min(receipt_total) AS DOUBLE) AS min,
       quantile_cont(CAST(receipt_total AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(receipt_total AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(receipt_total AS DOUBLE), 0.75) AS q3, CAST(max(receipt_total) AS DOUBLE) AS max
FROM receipts r LEFT JOIN shops s ON r.shop_code = s.shop_code GROUP BY s.format
