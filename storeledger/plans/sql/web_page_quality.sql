-- uses: web_parsed
WITH o AS (SELECT batch_id, unnest(json_extract_string(body, '$.orders[*].order_id')) AS order_id FROM web_parsed WHERE reject_reason IS NULL),
d AS (SELECT batch_id, count(*) AS n_orders, count(DISTINCT order_id) AS n_distinct_orders FROM o GROUP BY batch_id)
SELECT p.batch_id, count(*) AS n_fetches, count(*) FILTER (WHERE reject_reason IS NULL) AS n_ok,
       count(*) FILTER (WHERE reject_reason = 'http_error') AS n_http_error, count(*) FILTER (WHERE reject_reason = 'empty_body') AS n_empty_body,
       count(*) FILTER (WHERE reject_reason = 'bad_body') AS n_bad_body, count(*) - count(DISTINCT page_no) AS n_repeated,
       coalesce(any_value(d.n_orders), 0) AS n_orders, coalesce(any_value(d.n_distinct_orders), 0) AS n_distinct_orders
FROM web_parsed p LEFT JOIN d USING (batch_id) GROUP BY p.batch_id
