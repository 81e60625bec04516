-- uses: web_lines
WITH s AS (
  SELECT fetch_id, order_seq, any_value(order_id) AS order_id, any_value(created_at) AS created_at, any_value(updated_at) AS updated_at,
         any_value(status) AS status, any_value(payment) AS payment, any_value(delivery_city) AS delivery_city,
         any_value(pickup_shop) AS pickup_shop, any_value(card_no) AS card_no, count(*) AS n_lines,
         CAST(sum(round(qty * price * (1 - coalesce(discount, 0)), 2)) AS DECIMAL(18,2)) AS order_total, any_value(batch_id) AS batch_id
  FROM web_lines GROUP BY fetch_id, order_seq)
SELECT order_id, created_at, updated_at, status, payment, delivery_city, pickup_shop, card_no, n_lines, order_total, fetch_id, batch_id, order_seq
FROM s QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, fetch_id DESC, order_seq DESC) = 1
