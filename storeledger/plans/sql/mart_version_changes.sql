-- uses: classified
WITH first_arrival AS (
  SELECT file_name, date_trunc('month', min(arrived_at))::DATE AS load_month, bool_or(source = 'till') AS till
  FROM batch_arrivals GROUP BY file_name
),
good AS (
  SELECT c.line_uuid, c.export_file, c.line_no, c.t_shop_code AS shop_code, c.t_sold_at AS sold_at, c.t_line_total AS line_total,
         coalesce(a.load_month, (SELECT max(load_month) FROM first_arrival WHERE till)) AS load_month
  FROM classified c LEFT JOIN first_arrival a ON a.file_name = c.export_file
  WHERE c.side = 'good'
),
loads AS (
  SELECT load_month, lag(load_month) OVER (ORDER BY load_month) AS previous FROM (SELECT DISTINCT load_month FROM good)
),
held AS (
  SELECT l.load_month, g.shop_code, date_trunc('month', g.sold_at)::DATE AS sale_month, g.line_total
  FROM loads l JOIN good g ON g.load_month <= l.load_month
  QUALIFY row_number() OVER (PARTITION BY l.load_month, g.line_uuid ORDER BY g.export_file, g.line_no) = 1
),
totals AS (
  SELECT load_month, shop_code, sale_month, count(*) AS n, sum(line_total) AS revenue FROM held GROUP BY ALL
),
pairs AS (
  SELECT load_month, shop_code, sale_month, n AS n_after, revenue AS r_after, 0 AS n_before, 0 AS r_before FROM totals
  UNION ALL
  SELECT l.load_month, shop_code, sale_month, 0, 0, n, revenue FROM totals t JOIN loads l ON l.previous = t.load_month
)
SELECT load_month, shop_code, sale_month,
       sum(n_before)::BIGINT AS n_lines_before, sum(r_before)::DECIMAL(28,2) AS revenue_before,
       sum(n_after)::BIGINT AS n_lines_after, sum(r_after)::DECIMAL(28,2) AS revenue_after
FROM pairs GROUP BY ALL
HAVING sum(n_before) <> sum(n_after) OR coalesce(sum(r_before), 0) <> coalesce(sum(r_after), 0)
