WITH k AS (
  SELECT 'till_lines' AS t, 'line_uuid' AS kc, line_uuid IS NULL AS nk, line_uuid AS v FROM till_lines
  UNION ALL SELECT 'till_lines', 'export_file,line_no', export_file IS NULL OR line_no IS NULL, export_file || chr(1) || CAST(line_no AS VARCHAR) FROM till_lines
  UNION ALL SELECT 'member_snapshots', 'snapshot_date,card_no', snapshot_date IS NULL OR card_no IS NULL, CAST(snapshot_date AS VARCHAR) || chr(1) || card_no FROM member_snapshots
  UNION ALL SELECT 'product_catalog', 'sku,updated_at', sku IS NULL OR updated_at IS NULL, sku || chr(1) || CAST(updated_at AS VARCHAR) FROM product_catalog
  UNION ALL SELECT 'web_order_pages', 'batch_id,page_no', batch_id IS NULL OR page_no IS NULL, CAST(batch_id AS VARCHAR) || chr(1) || CAST(page_no AS VARCHAR) FROM web_order_pages
  UNION ALL SELECT 'batch_arrivals', 'batch_id', batch_id IS NULL, CAST(batch_id AS VARCHAR) FROM batch_arrivals
  UNION ALL SELECT 'load_runs', 'log_id', log_id IS NULL, CAST(log_id AS VARCHAR) FROM load_runs),
c AS (SELECT t, kc, v, count(*) AS n FROM k WHERE NOT nk GROUP BY ALL)
SELECT t AS table_name, kc AS key_columns,
       (SELECT count(*) FROM k k2 WHERE k2.t = x.t AND k2.kc = x.kc) AS n_rows,
       (SELECT count(*) FROM k k2 WHERE k2.t = x.t AND k2.kc = x.kc AND k2.nk) AS n_null_keys,
       coalesce((SELECT sum(n) FROM c WHERE c.t = x.t AND c.kc = x.kc AND n > 1), 0)::BIGINT AS n_dup_rows,
       (SELECT count(*) FROM c WHERE c.t = x.t AND c.kc = x.kc AND n > 1) AS n_dup_keys
FROM (SELECT DISTINCT t, kc FROM k) x
