SELECT *, n_null_rows = 0 AND n_distinct = n_rows AS is_key FROM (
SELECT 'line_uuid' AS columns, count(*) AS n_rows, count(*) FILTER (WHERE line_uuid IS NULL) AS n_null_rows,
       count(DISTINCT line_uuid) AS n_distinct FROM till_lines
UNION ALL SELECT 'receipt_id,line_seq', count(*), count(*) FILTER (WHERE receipt_id IS NULL OR line_seq IS NULL),
       count(DISTINCT (receipt_id, line_seq)) FILTER (WHERE receipt_id IS NOT NULL AND line_seq IS NOT NULL) FROM till_lines
UNION ALL SELECT 'export_file,line_no', count(*), count(*) FILTER (WHERE export_file IS NULL OR line_no IS NULL),
       count(DISTINCT (export_file, line_no)) FILTER (WHERE export_file IS NOT NULL AND line_no IS NOT NULL) FROM till_lines
UNION ALL SELECT 'receipt_id', count(*), count(*) FILTER (WHERE receipt_id IS NULL), count(DISTINCT receipt_id) FROM till_lines
UNION ALL SELECT 'fiscal_sign,line_seq', count(*), count(*) FILTER (WHERE fiscal_sign IS NULL OR line_seq IS NULL),
       count(DISTINCT (fiscal_sign, line_seq)) FILTER (WHERE fiscal_sign IS NOT NULL AND line_seq IS NOT NULL) FROM till_lines
UNION ALL SELECT 'line_uuid,export_file', count(*), count(*) FILTER (WHERE line_uuid IS NULL OR export_file IS NULL),
       count(DISTINCT (line_uuid, export_file)) FILTER (WHERE line_uuid IS NOT NULL AND export_file IS NOT NULL) FROM till_lines
)
