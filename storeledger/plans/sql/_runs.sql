-- uses: log
WITH la AS (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC, started_at DESC, log_id DESC) = 1),
st AS (SELECT run_id,
         CASE WHEN count(*) FILTER (WHERE status = 'success' AND step IN ('staging', 'nds', 'dds', 'marts')) = 4 THEN 'success'
              WHEN count(*) FILTER (WHERE status = 'running') > 0 THEN 'running' ELSE 'failed' END AS status
       FROM la GROUP BY run_id)
SELECT l.run_id, min(l.batch_id) AS batch_id, any_value(st.status) AS status, min(l.started_at) AS first_started_at,
       count(*) AS n_attempts,
       sum(CASE WHEN l.finished_at IS NOT NULL THEN epoch_us(l.finished_at) - epoch_us(l.started_at) END) AS duration_us
FROM log l JOIN st USING (run_id) GROUP BY l.run_id
