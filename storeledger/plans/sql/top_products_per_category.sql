-- uses: lines_cat, nds_products
WITH p AS (SELECT category, sku, count(*) AS n_lines, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue FROM lines_cat WHERE sku IN (SELECT sku FROM nds_products) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, sku) AS INTEGER) AS rank FROM p)
SELECT r.category, r.rank, r.sku, n.product_name, r.n_lines, r.revenue
FROM r LEFT JOIN nds_products n ON r.sku = n.sku WHERE r.rank <= 5
