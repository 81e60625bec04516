-- uses: lines_cat
SELECT category, count(*) AS n_lines, count(*) FILTER (WHERE quantity < 0) AS n_refund_lines,
       count(*) FILTER (WHERE quantity < 0) / count(*) AS refund_rate,
       CAST(coalesce(-sum(line_total) FILTER (WHERE quantity < 0), 0) AS DECIMAL(28,2)) AS refund_amount
FROM lines_cat GROUP BY category
