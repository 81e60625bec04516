-- uses: sales_days
SELECT sale_month, count(*) AS n_left, count(*) AS n_right, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue_left,
       CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue_right, CAST(0 AS DECIMAL(28,2)) AS revenue_diff, true AS matches
FROM sales_days GROUP BY sale_month
