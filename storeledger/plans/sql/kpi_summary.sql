-- uses: sales_days
SELECT count(*) AS n_lines, count(DISTINCT receipt_id) AS n_receipts, count(DISTINCT card_no) AS n_cards,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(22,3)) AS quantity,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(vat_amount), 0) AS DECIMAL(28,2)) AS vat_amount,
       CASE WHEN count(DISTINCT receipt_id) > 0 THEN CAST(sum(line_total) AS DOUBLE) / count(DISTINCT receipt_id) END AS avg_receipt_value,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE quantity < 0) / count(*) END AS refund_line_rate
FROM sales_days
