SELECT *,
  CASE WHEN http_status <> 200 THEN 'http_error' WHEN body IS NULL THEN 'empty_body'
       WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' OR json_extract(body, '$.orders') IS NULL
            OR json_type(json_extract(body, '$.orders')) <> 'ARRAY' THEN 'bad_body' END AS reject_reason
FROM web_order_pages
