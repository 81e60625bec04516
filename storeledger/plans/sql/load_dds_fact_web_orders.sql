-- uses: web_lines, web_orders, dim_product, member_history
WITH ds AS (SELECT shop_code, row_number() OVER (ORDER BY shop_code) AS shop_sk FROM shops),
dm AS (SELECT *, row_number() OVER (ORDER BY card_no, valid_from) AS member_sk FROM member_history)
SELECT l.order_id, CAST(l.line_seq AS INTEGER) AS line_seq, CAST(strftime(l.created_at, '%Y%m%d') AS INTEGER) AS date_key,
       coalesce(ds.shop_sk, -1) AS shop_sk, coalesce(dp.product_sk, -1) AS product_sk, coalesce(dm.member_sk, -1) AS member_sk,
       o.status, CAST(l.qty AS DECIMAL(12,3)) AS quantity,
       CAST(round(l.qty * l.price * (1 - coalesce(l.discount, 0)), 2) AS DECIMAL(18,2)) AS revenue
FROM web_lines l JOIN web_orders o ON l.fetch_id = o.fetch_id AND l.order_seq = o.order_seq
LEFT JOIN ds ON l.pickup_shop = ds.shop_code
LEFT JOIN dim_product dp ON l.sku = dp.sku AND dp.product_sk >= 0
LEFT JOIN dm ON l.card_no = dm.card_no AND dm.valid_from <= CAST(l.created_at AS DATE) AND CAST(l.created_at AS DATE) < dm.valid_to
