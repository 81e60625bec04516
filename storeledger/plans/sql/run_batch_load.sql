-- uses: classified, nds_products
WITH b AS (SELECT batch_id, arg_min(file_name, (arrived_at, arrival_id)) AS file_name FROM batch_arrivals WHERE source = 'till' GROUP BY batch_id),
r AS (SELECT b.batch_id, c.* FROM b JOIN classified c ON c.export_file = b.file_name),
g AS (SELECT r.*, CASE WHEN t_payment_type IN ('card', 'cash', 'sbp', 'gift') THEN t_payment_type END AS pay FROM r WHERE side = 'good'),
cnt AS (
  SELECT b.batch_id,
         (SELECT count(DISTINCT line_no) FROM r WHERE r.batch_id = b.batch_id) AS n_staged,
         (SELECT count(DISTINCT line_no) FROM r WHERE r.batch_id = b.batch_id AND side = 'bad') AS n_bad,
         (SELECT count(DISTINCT line_uuid) FROM g WHERE g.batch_id = b.batch_id) AS n_good,
         (SELECT count(DISTINCT (CAST(g.t_sold_at AS DATE), g.t_shop_code, coalesce(p.category, 'UNKNOWN')))
            FROM g LEFT JOIN nds_products p ON g.sku = p.sku WHERE g.batch_id = b.batch_id) AS n_cells
  FROM b)
SELECT batch_id, 'staging' AS step, 1 AS attempt, 'success' AS status, n_staged AS rows_read, n_staged AS rows_written, 0 AS rows_rejected FROM cnt
UNION ALL SELECT batch_id, 'nds', 1, 'success', n_staged, n_good, n_bad FROM cnt
UNION ALL SELECT batch_id, 'dds', 1, 'success', n_good, n_good, 0 FROM cnt
UNION ALL SELECT batch_id, 'marts', 1, 'success', n_good, n_cells, 0 FROM cnt
