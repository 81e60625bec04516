-- uses: runs, batches
WITH r AS (SELECT batch_id, count(*) AS n_runs, count(*) FILTER (WHERE status = 'success') AS n_ok,
                  arg_max(status, (first_started_at, run_id)) AS last_status FROM runs GROUP BY batch_id)
SELECT b.batch_id, b.source, b.file_name, b.first_arrived_at, b.n_deliveries, coalesce(r.n_runs, 0) AS n_runs,
       coalesce(r.last_status, 'never_run') AS last_run_status
FROM batches b LEFT JOIN r USING (batch_id) WHERE coalesce(r.n_ok, 0) = 0
