-- uses: sales_days
SELECT s.city, l.shop_code, CAST(bit_count(grouping(s.city, l.shop_code)) AS INTEGER) AS level,
       count(*) AS n_lines, count(DISTINCT receipt_id) AS n_receipts, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue
FROM sales_days l LEFT JOIN shops s ON l.shop_code = s.shop_code
GROUP BY ROLLUP (s.city, l.shop_code)
