-- uses: classified
WITH q AS (
  SELECT * FROM classified QUALIFY row_number() OVER (PARTITION BY export_file, line_no ORDER BY line_uuid) = 1
), r AS (
  SELECT export_file, rule, count(*) AS n FROM (SELECT export_file, unnest(failed_rules) AS rule FROM q WHERE side = 'bad') GROUP BY ALL
), top AS (
  SELECT export_file, rule AS top_rule FROM r QUALIFY row_number() OVER (PARTITION BY export_file ORDER BY n DESC, rule) = 1
)
SELECT q.export_file, count(*) AS n_rows, count(*) FILTER (WHERE side = 'bad') AS n_bad,
       count(*) FILTER (WHERE side = 'bad') / count(*) AS bad_rate, any_value(top.top_rule) AS top_rule
FROM q LEFT JOIN top USING (export_file) GROUP BY q.export_file
