WITH r AS (
  SELECT 'till_lines.sku' AS child, 'product_catalog.sku' AS parent, sku AS v, sku IN (SELECT sku FROM product_catalog WHERE sku IS NOT NULL) AS found FROM till_lines
  UNION ALL SELECT 'till_lines.card_no', 'member_snapshots.card_no', trim(card_no), trim(card_no) IN (SELECT card_no FROM member_snapshots WHERE card_no IS NOT NULL) FROM till_lines
  UNION ALL SELECT 'till_lines.shop_code', 'shops.shop_code', upper(trim(shop_code)), upper(trim(shop_code)) IN (SELECT shop_code FROM shops WHERE shop_code IS NOT NULL) FROM till_lines
  UNION ALL SELECT 'till_lines.export_file', 'batch_arrivals.file_name', export_file, export_file IN (SELECT file_name FROM batch_arrivals WHERE file_name IS NOT NULL) FROM till_lines
  UNION ALL SELECT 'load_runs.batch_id', 'batch_arrivals.batch_id', CAST(batch_id AS VARCHAR), batch_id IN (SELECT batch_id FROM batch_arrivals WHERE batch_id IS NOT NULL) FROM load_runs)
SELECT child, parent, count(v) AS n_checked, count(v) FILTER (WHERE NOT found) AS n_orphans,
       count(DISTINCT v) FILTER (WHERE NOT found) AS n_orphan_values
FROM r GROUP BY child, parent
