-- uses: web_parsed
WITH o AS (
  SELECT fetch_id, batch_id, page_no, CAST(g.i + 1 AS INTEGER) AS order_seq, json_extract(body, '$.orders[' || g.i || ']') AS o
  FROM web_parsed, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.orders') AS BIGINT))) AS i) g
  WHERE reject_reason IS NULL),
l AS (
  SELECT o.*, CAST(h.i + 1 AS INTEGER) AS line_seq, json_extract(o, '$.lines[' || h.i || ']') AS l
  FROM o, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(o, '$.lines'), 0) AS BIGINT))) AS i) h)
SELECT fetch_id, batch_id, page_no, order_seq, o ->> 'order_id' AS order_id,
       TRY_CAST(o ->> 'created_at' AS TIMESTAMP) AS created_at, TRY_CAST(o ->> 'updated_at' AS TIMESTAMP) AS updated_at,
       o ->> 'status' AS status, o ->> 'payment' AS payment, o ->> 'delivery_city' AS delivery_city,
       o ->> 'pickup_shop' AS pickup_shop, o ->> 'card_no' AS card_no, line_seq, l ->> 'sku' AS sku,
       TRY_CAST(trim(l ->> 'qty') AS DECIMAL(12,3)) AS qty, TRY_CAST(trim(l ->> 'price') AS DECIMAL(18,2)) AS price,
       TRY_CAST(trim(l ->> 'discount') AS DECIMAL(4,2)) AS discount
FROM l
