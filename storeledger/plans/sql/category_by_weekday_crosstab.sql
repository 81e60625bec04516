-- uses: lines_cat
SELECT category,
  CAST(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 1), 0) AS DECIMAL(28,2)) AS mon,
  CAST(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 2), 0) AS DECIMAL(28,2)) AS tue,
  CAST(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 3), 0) AS DECIMAL(28,2)) AS wed,
  CAST(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 4), 0) AS DECIMAL(28,2)) AS thu,
  CAST(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 5), 0) AS DECIMAL(28,2)) AS fri,
  CAST(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 6), 0) AS DECIMAL(28,2)) AS sat,
  CAST(coalesce(sum(line_total) FILTER (WHERE isodow(sale_date) = 7), 0) AS DECIMAL(28,2)) AS sun
FROM lines_cat GROUP BY category
