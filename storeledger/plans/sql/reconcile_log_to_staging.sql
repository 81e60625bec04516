-- uses: log
WITH b AS (SELECT DISTINCT batch_id, file_name FROM batch_arrivals WHERE source = 'till'),
lg AS (SELECT batch_id, arg_max(rows_read, (started_at, log_id)) AS logged_rows FROM log WHERE step = 'staging' AND status = 'success' GROUP BY batch_id),
a AS (SELECT export_file, count(DISTINCT line_no) AS actual_rows FROM till_lines GROUP BY export_file)
SELECT b.batch_id, b.file_name, lg.logged_rows, coalesce(a.actual_rows, 0) AS actual_rows,
       lg.logged_rows - coalesce(a.actual_rows, 0) AS diff, coalesce(lg.logged_rows - coalesce(a.actual_rows, 0) = 0, false) AS matches
FROM b LEFT JOIN lg USING (batch_id) LEFT JOIN a ON a.export_file = b.file_name
