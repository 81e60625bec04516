-- uses: nds_products
SELECT sku, row_number() OVER (ORDER BY sku) AS product_sk, product_name, category, subcategory, brand, pack_size,
       sold_by_weight, list_price, vat_rate, is_active FROM nds_products
UNION ALL
SELECT 'UNKNOWN', -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
