-- uses: log
WITH f AS (SELECT run_id, step, attempt, coalesce(trim(split_part(message, chr(10), 1)), 'unknown') AS reason FROM log WHERE status = 'failed'),
ok AS (SELECT run_id, step, max(attempt) AS ok_attempt FROM log WHERE status = 'success' GROUP BY ALL)
SELECT f.step, f.reason, count(*) AS n_failed, count(DISTINCT f.run_id) AS n_runs,
       count(*) FILTER (WHERE ok.ok_attempt > f.attempt) AS n_recovered
FROM f LEFT JOIN ok USING (run_id, step) GROUP BY ALL
