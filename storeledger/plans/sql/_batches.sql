SELECT batch_id, arg_min(source, (arrived_at, arrival_id)) AS source, arg_min(file_name, (arrived_at, arrival_id)) AS file_name,
       arg_min(business_date, (arrived_at, arrival_id)) AS business_date, min(arrived_at) AS first_arrived_at, count(*) AS n_deliveries
FROM batch_arrivals GROUP BY batch_id
