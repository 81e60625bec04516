-- uses: sales_days
WITH l AS (SELECT CAST(quantity AS DOUBLE) AS quantity, CAST(unit_price AS DOUBLE) AS unit_price,
                  CAST(discount_pct AS DOUBLE) AS discount_pct, CAST(line_total AS DOUBLE) AS line_total FROM sales_days),
p AS (SELECT * FROM (VALUES ('quantity', 'unit_price', 1), ('quantity', 'discount_pct', 2), ('quantity', 'line_total', 3),
                            ('unit_price', 'discount_pct', 4), ('unit_price', 'line_total', 5), ('discount_pct', 'line_total', 6)) v(col_a, col_b, k)),
x AS (SELECT p.col_a, p.col_b, p.k,
        CASE p.k WHEN 1 THEN l.quantity WHEN 2 THEN l.quantity WHEN 3 THEN l.quantity WHEN 4 THEN l.unit_price WHEN 5 THEN l.unit_price ELSE l.discount_pct END AS a,
        CASE p.k WHEN 1 THEN l.unit_price WHEN 2 THEN l.discount_pct WHEN 3 THEN l.line_total WHEN 4 THEN l.discount_pct WHEN 5 THEN l.line_total ELSE l.line_total END AS b
      FROM p, l)
SELECT col_a, col_b, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) >= 2
                 AND stddev_samp(a) FILTER (WHERE b IS NOT NULL) > 0 AND stddev_samp(b) FILTER (WHERE a IS NOT NULL) > 0
            THEN corr(a, b) END AS r
FROM x GROUP BY col_a, col_b, k
