-- uses: log, batches
WITH e AS (SELECT * FROM (VALUES ('staging', 'landing', 'staging'), ('nds', 'staging', 'nds'), ('dds', 'nds', 'dds'), ('marts', 'dds', 'marts')) v(step, from_layer, to_layer))
SELECT b.source, l.step, e.from_layer, e.to_layer, count(*) AS n_attempts, CAST(sum(rows_read) AS BIGINT) AS rows_read,
       CAST(sum(rows_written) AS BIGINT) AS rows_written, CAST(sum(rows_rejected) AS BIGINT) AS rows_rejected
FROM log l LEFT JOIN batches b USING (batch_id) LEFT JOIN e ON e.step = l.step
WHERE l.status = 'success' GROUP BY ALL
