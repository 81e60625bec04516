-- uses: lines_cat
SELECT sale_date, shop_code, category, count(*) AS n_lines, count(DISTINCT receipt_id) AS n_receipts,
       CAST(sum(quantity) AS DECIMAL(22,3)) AS quantity, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue
FROM lines_cat GROUP BY ALL
