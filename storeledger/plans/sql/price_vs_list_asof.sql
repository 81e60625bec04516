-- uses: sales_lines
WITH v AS (SELECT sku, updated_at, max(list_price) AS list_price FROM (SELECT DISTINCT * FROM product_catalog) GROUP BY ALL)
SELECT l.line_uuid, l.sku, l.sold_at, l.unit_price, CAST(v.list_price AS DECIMAL(18,2)) AS list_price, v.updated_at AS list_updated_at,
       CAST(l.unit_price - CAST(v.list_price AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS price_diff,
       l.unit_price - CAST(v.list_price AS DECIMAL(18,2)) = 0 AS is_list_price
FROM sales_lines l ASOF JOIN v ON l.sku = v.sku AND v.updated_at <= l.sold_at
