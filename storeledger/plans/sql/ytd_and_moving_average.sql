-- uses: sales_days
WITH d AS (SELECT shop_code, sale_date, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue FROM sales_days GROUP BY ALL),
f AS (SELECT s.shop_code, CAST(g.day AS DATE) AS sale_date FROM shops s,
        generate_series((SELECT min(sale_date) FROM sales_days)::TIMESTAMP, (SELECT max(sale_date) FROM sales_days)::TIMESTAMP, INTERVAL 1 DAY) g(day)),
s AS (SELECT f.shop_code, f.sale_date, coalesce(d.revenue, 0)::DECIMAL(28,2) AS revenue
      FROM f LEFT JOIN d ON f.shop_code = d.shop_code AND f.sale_date = d.sale_date)
SELECT shop_code, sale_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY shop_code, year(sale_date) ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS ytd_revenue,
       CAST(avg(revenue) OVER (PARTITION BY shop_code ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS ma7_revenue
FROM s
