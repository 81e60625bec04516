WITH d AS (SELECT * FROM (VALUES ('receipt_id', 'shop_code', 1), ('receipt_id', 'sold_at', 2), ('receipt_id', 'card_no', 3),
                                 ('receipt_id', 'payment_type', 4), ('sku', 'product_name', 5), ('line_uuid', 'receipt_id', 6),
                                 ('export_file', 'shop_code', 7)) v(lhs, rhs, k)),
x AS (SELECT d.lhs, d.rhs, d.k,
        CASE d.k WHEN 1 THEN receipt_id WHEN 2 THEN receipt_id WHEN 3 THEN receipt_id WHEN 4 THEN receipt_id
                 WHEN 5 THEN sku WHEN 6 THEN line_uuid ELSE export_file END AS x,
        CASE d.k WHEN 1 THEN shop_code WHEN 2 THEN sold_at WHEN 3 THEN card_no WHEN 4 THEN payment_type
                 WHEN 5 THEN product_name WHEN 6 THEN receipt_id ELSE shop_code END AS y
      FROM d, till_lines),
g AS (SELECT lhs, rhs, k, x, count(DISTINCT coalesce(y, chr(1) || 'null')) AS ny FROM x GROUP BY lhs, rhs, k, x)
SELECT lhs, rhs, count(*) AS n_lhs_values, count(*) FILTER (WHERE ny > 1) AS n_violating, count(*) FILTER (WHERE ny > 1) = 0 AS holds
FROM g GROUP BY lhs, rhs, k
