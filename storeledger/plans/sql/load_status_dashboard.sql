-- uses: runs
SELECT CAST(date_trunc('month', first_started_at) AS DATE) AS month, status, count(*) AS n_loads,
       count(DISTINCT batch_id) AS n_batches, CAST(sum(n_attempts) AS BIGINT) AS n_attempts, coalesce(sum(duration_us), 0) / 1e6 AS duration_s
FROM runs GROUP BY ALL
