-- uses: sales_days, nds_products
SELECT l.*, coalesce(p.category, 'UNKNOWN') AS category
FROM sales_days l LEFT JOIN nds_products p ON l.sku = p.sku
