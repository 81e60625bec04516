-- uses: log, runs, batches
WITH la AS (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC, started_at DESC, log_id DESC) = 1),
ok AS (SELECT r.batch_id, arg_min_null(la.finished_at, (r.first_started_at, r.run_id)) AS loaded_at, true AS loaded
       FROM runs r LEFT JOIN la ON la.run_id = r.run_id AND la.step = 'marts' WHERE r.status = 'success' GROUP BY r.batch_id),
x AS (SELECT b.*, ok.loaded_at, ok.loaded,
        (epoch_us(b.first_arrived_at) - epoch_us(CAST(b.business_date + INTERVAL 1 DAY AS TIMESTAMP))) / 3.6e9 AS arr_h,
        (epoch_us(ok.loaded_at) - epoch_us(b.first_arrived_at)) / 3.6e9 AS load_h
      FROM batches b LEFT JOIN ok USING (batch_id))
SELECT source, CAST(date_trunc('month', business_date) AS DATE) AS business_month, count(*) AS n_batches,
       count(loaded) AS n_loaded, avg(arr_h) AS avg_arrival_delay_h, max(arr_h) AS max_arrival_delay_h, avg(load_h) AS avg_load_delay_h
FROM x GROUP BY ALL
