-- uses: sales_days
SELECT s.city, CAST(year(l.sale_date) AS INTEGER) AS year, count(*) AS n_lines, count(DISTINCT l.receipt_id) AS n_receipts,
       CAST(sum(l.line_total) AS DECIMAL(28,2)) AS revenue
FROM sales_days l LEFT JOIN shops s ON l.shop_code = s.shop_code GROUP BY ALL
