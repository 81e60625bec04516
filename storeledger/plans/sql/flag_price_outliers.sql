-- uses: sales_days
WITH q AS (SELECT sku, quantile_cont(CAST(unit_price AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(unit_price AS DOUBLE), 0.75) AS q3
           FROM sales_days WHERE unit_price IS NOT NULL GROUP BY sku)
SELECT l.line_uuid, l.sku, CAST(l.unit_price AS DOUBLE) AS unit_price, q.q1, q.q3,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM sales_days l JOIN q ON l.sku = q.sku
WHERE CAST(l.unit_price AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1) OR CAST(l.unit_price AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1)
