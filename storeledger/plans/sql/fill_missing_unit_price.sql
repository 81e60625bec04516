-- uses: typed_lines
WITH l AS (SELECT * FROM typed_lines WHERE bad_line IS NULL),
m AS (
  SELECT sku, CAST(round((v[CAST(floor((n - 1) / 2) AS BIGINT) + 1] + v[CAST(floor(n / 2) AS BIGINT) + 1]) / 2, 2) AS DECIMAL(18,2)) AS med
  FROM (SELECT sku, list_sort(list(t_unit_price)) AS v, count(t_unit_price) AS n
        FROM l WHERE t_unit_price IS NOT NULL GROUP BY sku)
)
SELECT export_file, line_no, l.sku, CAST(coalesce(t_unit_price, m.med) AS DECIMAL(18,2)) AS unit_price,
       coalesce(t_payment_type, 'unknown') AS payment_type,
       (t_unit_price IS NULL AND m.med IS NOT NULL) AS unit_price_filled
FROM l LEFT JOIN m ON l.sku = m.sku
