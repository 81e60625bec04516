SELECT batch_id, arg_min(source, (arrived_at, arrival_id)) AS source, arg_min(file_name, (arrived_at, arrival_id)) AS file_name,
       count(*) AS n_deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) / 3.6e9 AS gap_hours, count(DISTINCT checksum) = 1 AS same_checksum
FROM batch_arrivals GROUP BY batch_id HAVING count(*) > 1
