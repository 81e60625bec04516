-- uses: web_orders
SELECT * EXCLUDE (batch_id, order_seq) REPLACE (CAST(n_lines AS INTEGER) AS n_lines) FROM web_orders
