-- uses: sales_lines, web_lines, web_orders
SELECT 'till' AS channel, line_uuid AS line_key, receipt_id, sold_at AS sale_ts, shop_code, card_no, sku, quantity, line_total AS amount,
       'sold' AS status FROM sales_lines
UNION ALL
SELECT 'web', l.order_id || '#' || CAST(l.line_seq AS VARCHAR), l.order_id, l.created_at, l.pickup_shop, l.card_no, l.sku, l.qty,
       CAST(round(l.qty * l.price * (1 - coalesce(l.discount, 0)), 2) AS DECIMAL(18,2)), o.status
FROM web_lines l JOIN web_orders o ON l.fetch_id = o.fetch_id AND l.order_seq = o.order_seq
