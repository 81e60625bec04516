-- uses: typed_lines
WITH l AS (SELECT DISTINCT export_file, line_no, CAST(t_sold_at AS DATE) AS sale_date FROM typed_lines WHERE t_sold_at IS NOT NULL),
f AS (SELECT file_name AS export_file, min(business_date) AS business_date, min(arrived_at) AS first_arrival FROM batch_arrivals GROUP BY file_name)
SELECT l.export_file, f.business_date, f.first_arrival, count(*) AS n_lines,
       count(*) FILTER (WHERE l.sale_date < f.business_date) AS n_late,
       CAST(coalesce(max(f.business_date - l.sale_date) FILTER (WHERE l.sale_date < f.business_date), 0) AS INTEGER) AS max_days_late
FROM l JOIN f USING (export_file) GROUP BY ALL
