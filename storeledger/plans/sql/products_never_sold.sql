-- uses: sales_lines, nds_products
SELECT sku, product_name, category, updated_at FROM nds_products
WHERE is_active AND sku NOT IN (SELECT sku FROM sales_lines WHERE sku IS NOT NULL)
