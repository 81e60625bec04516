SELECT 'till_lines' AS table_name, pos.column_name, CAST(pos.position AS INTEGER) AS position, pos.data_type,
       (SELECT count(*) FROM till_lines) AS n_rows, (SELECT count(*) FROM till_lines) - coalesce(s.nn, 0) AS n_nulls, coalesce(s.nd, 0) AS n_distinct
FROM (SELECT * FROM (VALUES ('export_file', 1, 'string'), ('line_no', 2, 'bigint'), ('line_uuid', 3, 'string'), ('receipt_id', 4, 'string'), ('fiscal_sign', 5, 'string'), ('line_seq', 6, 'string'), ('sold_at', 7, 'string'), ('shop_code', 8, 'string'), ('till_id', 9, 'string'), ('cashier_id', 10, 'string'), ('card_no', 11, 'string'), ('sku', 12, 'string'), ('product_name', 13, 'string'), ('quantity', 14, 'string'), ('unit_price', 15, 'string'), ('discount_pct', 16, 'string'), ('line_total', 17, 'string'), ('vat_rate', 18, 'string'), ('payment_type', 19, 'string'), ('bad_line', 20, 'string')) v(column_name, position, data_type)) pos
LEFT JOIN (SELECT column_name, count(*) AS nn, count(DISTINCT v) AS nd
           FROM (UNPIVOT (SELECT CAST(export_file AS VARCHAR) AS export_file, CAST(line_no AS VARCHAR) AS line_no, CAST(line_uuid AS VARCHAR) AS line_uuid, CAST(receipt_id AS VARCHAR) AS receipt_id, CAST(fiscal_sign AS VARCHAR) AS fiscal_sign, CAST(line_seq AS VARCHAR) AS line_seq, CAST(sold_at AS VARCHAR) AS sold_at, CAST(shop_code AS VARCHAR) AS shop_code, CAST(till_id AS VARCHAR) AS till_id, CAST(cashier_id AS VARCHAR) AS cashier_id, CAST(card_no AS VARCHAR) AS card_no, CAST(sku AS VARCHAR) AS sku, CAST(product_name AS VARCHAR) AS product_name, CAST(quantity AS VARCHAR) AS quantity, CAST(unit_price AS VARCHAR) AS unit_price, CAST(discount_pct AS VARCHAR) AS discount_pct, CAST(line_total AS VARCHAR) AS line_total, CAST(vat_rate AS VARCHAR) AS vat_rate, CAST(payment_type AS VARCHAR) AS payment_type, CAST(bad_line AS VARCHAR) AS bad_line FROM till_lines) ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY column_name) s USING (column_name)
UNION ALL
SELECT 'web_order_pages' AS table_name, pos.column_name, CAST(pos.position AS INTEGER) AS position, pos.data_type,
       (SELECT count(*) FROM web_order_pages) AS n_rows, (SELECT count(*) FROM web_order_pages) - coalesce(s.nn, 0) AS n_nulls, coalesce(s.nd, 0) AS n_distinct
FROM (SELECT * FROM (VALUES ('fetch_id', 1, 'bigint'), ('batch_id', 2, 'bigint'), ('page_no', 3, 'int'), ('requested_at', 4, 'timestamp_ntz'), ('http_status', 5, 'int'), ('body', 6, 'string')) v(column_name, position, data_type)) pos
LEFT JOIN (SELECT column_name, count(*) AS nn, count(DISTINCT v) AS nd
           FROM (UNPIVOT (SELECT CAST(fetch_id AS VARCHAR) AS fetch_id, CAST(batch_id AS VARCHAR) AS batch_id, CAST(page_no AS VARCHAR) AS page_no, CAST(requested_at AS VARCHAR) AS requested_at, CAST(http_status AS VARCHAR) AS http_status, CAST(body AS VARCHAR) AS body FROM web_order_pages) ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY column_name) s USING (column_name)
UNION ALL
SELECT 'member_snapshots' AS table_name, pos.column_name, CAST(pos.position AS INTEGER) AS position, pos.data_type,
       (SELECT count(*) FROM member_snapshots) AS n_rows, (SELECT count(*) FROM member_snapshots) - coalesce(s.nn, 0) AS n_nulls, coalesce(s.nd, 0) AS n_distinct
FROM (SELECT * FROM (VALUES ('snapshot_date', 1, 'date'), ('card_no', 2, 'string'), ('full_name', 3, 'string'), ('gender', 4, 'string'), ('birth_date', 5, 'string'), ('city', 6, 'string'), ('tier', 7, 'string'), ('email', 8, 'string'), ('phone', 9, 'string'), ('signup_date', 10, 'date'), ('marketing_opt_in', 11, 'boolean')) v(column_name, position, data_type)) pos
LEFT JOIN (SELECT column_name, count(*) AS nn, count(DISTINCT v) AS nd
           FROM (UNPIVOT (SELECT CAST(snapshot_date AS VARCHAR) AS snapshot_date, CAST(card_no AS VARCHAR) AS card_no, CAST(full_name AS VARCHAR) AS full_name, CAST(gender AS VARCHAR) AS gender, CAST(birth_date AS VARCHAR) AS birth_date, CAST(city AS VARCHAR) AS city, CAST(tier AS VARCHAR) AS tier, CAST(email AS VARCHAR) AS email, CAST(phone AS VARCHAR) AS phone, CAST(signup_date AS VARCHAR) AS signup_date, CAST(marketing_opt_in AS VARCHAR) AS marketing_opt_in FROM member_snapshots) ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY column_name) s USING (column_name)
UNION ALL
SELECT 'product_catalog' AS table_name, pos.column_name, CAST(pos.position AS INTEGER) AS position, pos.data_type,
       (SELECT count(*) FROM product_catalog) AS n_rows, (SELECT count(*) FROM product_catalog) - coalesce(s.nn, 0) AS n_nulls, coalesce(s.nd, 0) AS n_distinct
FROM (SELECT * FROM (VALUES ('sku', 1, 'string'), ('product_name', 2, 'string'), ('category', 3, 'string'), ('subcategory', 4, 'string'), ('brand', 5, 'string'), ('pack_size', 6, 'string'), ('sold_by_weight', 7, 'boolean'), ('list_price', 8, 'double'), ('vat_rate', 9, 'double'), ('is_active', 10, 'boolean'), ('description', 11, 'string'), ('updated_at', 12, 'timestamp_ntz')) v(column_name, position, data_type)) pos
LEFT JOIN (SELECT column_name, count(*) AS nn, count(DISTINCT v) AS nd
           FROM (UNPIVOT (SELECT CAST(sku AS VARCHAR) AS sku, CAST(product_name AS VARCHAR) AS product_name, CAST(category AS VARCHAR) AS category, CAST(subcategory AS VARCHAR) AS subcategory, CAST(brand AS VARCHAR) AS brand, CAST(pack_size AS VARCHAR) AS pack_size, CAST(sold_by_weight AS VARCHAR) AS sold_by_weight, CAST(list_price AS VARCHAR) AS list_price, CAST(vat_rate AS VARCHAR) AS vat_rate, CAST(is_active AS VARCHAR) AS is_active, CAST(description AS VARCHAR) AS description, CAST(updated_at AS VARCHAR) AS updated_at FROM product_catalog) ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY column_name) s USING (column_name)
UNION ALL
SELECT 'shops' AS table_name, pos.column_name, CAST(pos.position AS INTEGER) AS position, pos.data_type,
       (SELECT count(*) FROM shops) AS n_rows, (SELECT count(*) FROM shops) - coalesce(s.nn, 0) AS n_nulls, coalesce(s.nd, 0) AS n_distinct
FROM (SELECT * FROM (VALUES ('shop_code', 1, 'string'), ('shop_name', 2, 'string'), ('format', 3, 'string'), ('city', 4, 'string'), ('district', 5, 'string'), ('address', 6, 'string'), ('floor_area_m2', 7, 'int'), ('opened_on', 8, 'date'), ('closed_on', 9, 'date')) v(column_name, position, data_type)) pos
LEFT JOIN (SELECT column_name, count(*) AS nn, count(DISTINCT v) AS nd
           FROM (UNPIVOT (SELECT CAST(shop_code AS VARCHAR) AS shop_code, CAST(shop_name AS VARCHAR) AS shop_name, CAST(format AS VARCHAR) AS format, CAST(city AS VARCHAR) AS city, CAST(district AS VARCHAR) AS district, CAST(address AS VARCHAR) AS address, CAST(floor_area_m2 AS VARCHAR) AS floor_area_m2, CAST(opened_on AS VARCHAR) AS opened_on, CAST(closed_on AS VARCHAR) AS closed_on FROM shops) ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY column_name) s USING (column_name)
UNION ALL
SELECT 'batch_arrivals' AS table_name, pos.column_name, CAST(pos.position AS INTEGER) AS position, pos.data_type,
       (SELECT count(*) FROM batch_arrivals) AS n_rows, (SELECT count(*) FROM batch_arrivals) - coalesce(s.nn, 0) AS n_nulls, coalesce(s.nd, 0) AS n_distinct
FROM (SELECT * FROM (VALUES ('arrival_id', 1, 'bigint'), ('batch_id', 2, 'bigint'), ('source', 3, 'string'), ('file_name', 4, 'string'), ('business_date', 5, 'date'), ('arrived_at', 6, 'timestamp_ntz'), ('size_bytes', 7, 'bigint'), ('checksum', 8, 'string')) v(column_name, position, data_type)) pos
LEFT JOIN (SELECT column_name, count(*) AS nn, count(DISTINCT v) AS nd
           FROM (UNPIVOT (SELECT CAST(arrival_id AS VARCHAR) AS arrival_id, CAST(batch_id AS VARCHAR) AS batch_id, CAST(source AS VARCHAR) AS source, CAST(file_name AS VARCHAR) AS file_name, CAST(business_date AS VARCHAR) AS business_date, CAST(arrived_at AS VARCHAR) AS arrived_at, CAST(size_bytes AS VARCHAR) AS size_bytes, CAST(checksum AS VARCHAR) AS checksum FROM batch_arrivals) ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY column_name) s USING (column_name)
UNION ALL
SELECT 'load_runs' AS table_name, pos.column_name, CAST(pos.position AS INTEGER) AS position, pos.data_type,
       (SELECT count(*) FROM load_runs) AS n_rows, (SELECT count(*) FROM load_runs) - coalesce(s.nn, 0) AS n_nulls, coalesce(s.nd, 0) AS n_distinct
FROM (SELECT * FROM (VALUES ('log_id', 1, 'bigint'), ('run_id', 2, 'bigint'), ('batch_id', 3, 'bigint'), ('step', 4, 'string'), ('attempt', 5, 'int'), ('status', 6, 'string'), ('started_at', 7, 'timestamp_ntz'), ('finished_at', 8, 'timestamp_ntz'), ('rows_read', 9, 'bigint'), ('rows_written', 10, 'bigint'), ('rows_rejected', 11, 'bigint'), ('message', 12, 'string')) v(column_name, position, data_type)) pos
LEFT JOIN (SELECT column_name, count(*) AS nn, count(DISTINCT v) AS nd
           FROM (UNPIVOT (SELECT CAST(log_id AS VARCHAR) AS log_id, CAST(run_id AS VARCHAR) AS run_id, CAST(batch_id AS VARCHAR) AS batch_id, CAST(step AS VARCHAR) AS step, CAST(attempt AS VARCHAR) AS attempt, CAST(status AS VARCHAR) AS status, CAST(started_at AS VARCHAR) AS started_at, CAST(finished_at AS VARCHAR) AS finished_at, CAST(rows_read AS VARCHAR) AS rows_read, CAST(rows_written AS VARCHAR) AS rows_written, CAST(rows_rejected AS VARCHAR) AS rows_rejected, CAST(message AS VARCHAR) AS message FROM load_runs) ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY column_name) s USING (column_name)
