-- uses: sales_lines
WITH b AS (SELECT DISTINCT receipt_id, sku FROM sales_lines WHERE quantity > 0 AND receipt_id IS NOT NULL),
k AS (SELECT sku, count(*) AS n FROM b GROUP BY sku),
p AS (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS n_both FROM b x JOIN b y ON x.receipt_id = y.receipt_id AND x.sku < y.sku GROUP BY ALL),
r AS (SELECT count(DISTINCT receipt_id) AS n FROM b)
SELECT sku_a, sku_b, a.n AS n_a, c.n AS n_b, n_both, n_both / a.n AS confidence_ab, n_both / c.n AS confidence_ba,
       CAST(n_both AS DOUBLE) * r.n / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN k a ON a.sku = sku_a JOIN k c ON c.sku = sku_b, r WHERE n_both * 1000 >= r.n
