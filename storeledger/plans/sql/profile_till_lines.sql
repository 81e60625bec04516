WITH pos AS (SELECT * FROM (VALUES ('export_file', 1, 'string'), ('line_no', 2, 'bigint'), ('line_uuid', 3, 'string'), ('receipt_id', 4, 'string'), ('fiscal_sign', 5, 'string'), ('line_seq', 6, 'string'), ('sold_at', 7, 'string'), ('shop_code', 8, 'string'), ('till_id', 9, 'string'), ('cashier_id', 10, 'string'), ('card_no', 11, 'string'), ('sku', 12, 'string'), ('product_name', 13, 'string'), ('quantity', 14, 'string'), ('unit_price', 15, 'string'), ('discount_pct', 16, 'string'), ('line_total', 17, 'string'), ('vat_rate', 18, 'string'), ('payment_type', 19, 'string'), ('bad_line', 20, 'string')) v(column_name, position, data_type)),
u AS (UNPIVOT (SELECT * REPLACE (CAST(line_no AS VARCHAR) AS line_no) FROM till_lines) ON COLUMNS(*) INTO NAME column_name VALUE v),
n AS (SELECT count(*) AS n_rows, min(line_no) AS mn, max(line_no) AS mx FROM till_lines),
s AS (SELECT column_name, count(*) AS nn, count(DISTINCT v) AS nd, min(v) AS mn, max(v) AS mx FROM u GROUP BY column_name)
SELECT pos.column_name, CAST(pos.position AS INTEGER) AS position, n.n_rows, n.n_rows - coalesce(s.nn, 0) AS n_nulls,
       coalesce(s.nd, 0) AS n_distinct,
       CASE WHEN pos.column_name = 'line_no' THEN CAST(n.mn AS VARCHAR) ELSE s.mn END AS min_value,
       CASE WHEN pos.column_name = 'line_no' THEN CAST(n.mx AS VARCHAR) ELSE s.mx END AS max_value
FROM pos CROSS JOIN n LEFT JOIN s USING (column_name)
