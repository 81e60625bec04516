-- uses: lines_cat
WITH m AS (SELECT category, sale_month, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue FROM lines_cat GROUP BY ALL),
f AS (SELECT c.category, CAST(g.m AS DATE) AS sale_month FROM (SELECT DISTINCT category FROM m) c,
        generate_series((SELECT min(sale_month) FROM m)::TIMESTAMP, (SELECT max(sale_month) FROM m)::TIMESTAMP, INTERVAL 1 MONTH) g(m)),
s AS (SELECT f.category, f.sale_month, coalesce(m.revenue, 0)::DECIMAL(28,2) AS revenue
      FROM f LEFT JOIN m ON f.category = m.category AND f.sale_month = m.sale_month)
SELECT category, sale_month, revenue,
       lag(revenue, 1) OVER w AS prev_revenue,
       CASE WHEN lag(revenue, 1) OVER w <> 0 THEN CAST(revenue - lag(revenue, 1) OVER w AS DOUBLE) / CAST(lag(revenue, 1) OVER w AS DOUBLE) END AS mom_pct,
       CASE WHEN lag(revenue, 12) OVER w <> 0 THEN CAST(revenue - lag(revenue, 12) OVER w AS DOUBLE) / CAST(lag(revenue, 12) OVER w AS DOUBLE) END AS yoy_pct
FROM s WINDOW w AS (PARTITION BY category ORDER BY sale_month)
