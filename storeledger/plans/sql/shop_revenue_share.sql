-- uses: sales_days
WITH p AS (SELECT l.shop_code, s.city, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue
           FROM sales_days l LEFT JOIN shops s ON l.shop_code = s.shop_code GROUP BY ALL)
SELECT city, shop_code, CAST(row_number() OVER w AS INTEGER) AS rank, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY city) <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY city) AS DOUBLE) END AS share,
       CASE WHEN sum(revenue) OVER (PARTITION BY city) <> 0 THEN CAST(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
            / CAST(sum(revenue) OVER (PARTITION BY city) AS DOUBLE) END AS cumulative_share
FROM p WINDOW w AS (PARTITION BY city ORDER BY revenue DESC, shop_code)
