-- uses: sales_lines
WITH l AS (SELECT shop_code, CAST(date_trunc('month', sold_at) AS DATE) AS m, line_total FROM sales_lines),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM l) + INTERVAL 12 MONTH, (SELECT max(m) FROM l)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS m),
c AS (SELECT s.format, s.shop_code, m.m, CAST(m.m - INTERVAL 12 MONTH AS DATE) AS e FROM shops s, months m
      WHERE s.opened_on <= m.m - INTERVAL 12 MONTH AND (s.closed_on IS NULL OR s.closed_on >= m.m + INTERVAL 1 MONTH)),
t AS (SELECT format, m AS sale_month, count(*) AS n_shops,
        CAST(coalesce(sum((SELECT sum(line_total) FROM l WHERE l.shop_code = c.shop_code AND l.m = c.m)), 0) AS DECIMAL(28,2)) AS revenue,
        CAST(coalesce(sum((SELECT sum(line_total) FROM l WHERE l.shop_code = c.shop_code AND l.m = c.e)), 0) AS DECIMAL(28,2)) AS prev_year_revenue
      FROM c GROUP BY ALL)
SELECT *, CASE WHEN prev_year_revenue <> 0 THEN CAST(revenue - prev_year_revenue AS DOUBLE) / CAST(prev_year_revenue AS DOUBLE) END AS growth FROM t
