-- uses: sales_days
WITH d AS (SELECT shop_code, sale_date, count(*) AS n_lines, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue
           FROM sales_days GROUP BY ALL),
f AS (SELECT s.shop_code, CAST(g.day AS DATE) AS sale_date FROM shops s,
        generate_series((SELECT min(sale_date) FROM sales_days)::TIMESTAMP, (SELECT max(sale_date) FROM sales_days)::TIMESTAMP, INTERVAL 1 DAY) g(day))
SELECT f.shop_code, f.sale_date, coalesce(d.n_lines, 0) AS n_lines, coalesce(d.revenue, 0)::DECIMAL(28,2) AS revenue,
       CASE WHEN d.n_lines > 0 THEN CAST(d.revenue AS DOUBLE) / d.n_lines END AS avg_line_value
FROM f LEFT JOIN d ON f.shop_code = d.shop_code AND f.sale_date = d.sale_date
