-- uses: sales_lines, receipts, nds_products, members, web_lines, web_orders
WITH m AS (SELECT DISTINCT card_no FROM members),
p AS (SELECT DISTINCT sku FROM nds_products),
s AS (SELECT DISTINCT shop_code FROM shops),
l AS (SELECT w.* FROM web_lines w JOIN (SELECT DISTINCT fetch_id, order_seq FROM web_orders) o USING (fetch_id, order_seq))
SELECT 'shops' AS table_name, count(*) AS n_rows, NULL::BIGINT AS n_no_shop, NULL::BIGINT AS n_no_member, NULL::BIGINT AS n_no_product FROM shops
UNION ALL SELECT 'products', count(*), NULL, NULL, NULL FROM nds_products
UNION ALL SELECT 'members', count(*), NULL, NULL, NULL FROM members
UNION ALL SELECT 'receipts', count(*),
  count(*) FILTER (WHERE shop_code IS NOT NULL AND shop_code NOT IN (FROM s)),
  count(*) FILTER (WHERE card_no IS NOT NULL AND card_no NOT IN (FROM m)), NULL FROM receipts
UNION ALL SELECT 'receipt_lines', count(*), NULL, NULL,
  count(*) FILTER (WHERE sku IS NOT NULL AND sku NOT IN (FROM p WHERE sku IS NOT NULL)) FROM sales_lines
UNION ALL SELECT 'web_orders', count(*),
  count(*) FILTER (WHERE pickup_shop IS NOT NULL AND pickup_shop NOT IN (FROM s)),
  count(*) FILTER (WHERE card_no IS NOT NULL AND card_no NOT IN (FROM m)), NULL FROM web_orders
UNION ALL SELECT 'web_order_lines', count(*), NULL, NULL,
  count(*) FILTER (WHERE sku IS NOT NULL AND sku NOT IN (FROM p WHERE sku IS NOT NULL)) FROM l
