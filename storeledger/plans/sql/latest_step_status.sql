-- uses: log, batches
SELECT b.source, l.step, arg_max(l.status, (l.started_at, l.log_id)) AS last_status, max(l.started_at) AS last_started_at,
       max(l.finished_at) FILTER (WHERE l.status = 'success') AS last_success_at,
       (epoch_us(TIMESTAMP '2025-01-15 00:00:00') - epoch_us(max(l.finished_at) FILTER (WHERE l.status = 'success'))) / 3.6e9 AS age_hours,
       count(*) FILTER (WHERE l.status = 'failed') AS n_failed
FROM log l LEFT JOIN batches b USING (batch_id) GROUP BY ALL
