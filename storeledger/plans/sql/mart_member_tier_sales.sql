-- uses: sales_lines, member_history
SELECT CAST(date_trunc('month', l.sold_at) AS DATE) AS sale_month,
       CASE WHEN l.card_no IS NULL THEN 'no_card' WHEN h.card_no IS NULL THEN 'unresolved' ELSE h.tier END AS tier,
       count(*) AS n_lines, count(DISTINCT l.receipt_id) AS n_receipts, count(DISTINCT l.card_no) AS n_members,
       CAST(sum(l.line_total) AS DECIMAL(28,2)) AS revenue
FROM sales_lines l LEFT JOIN member_history h
  ON l.card_no = h.card_no AND h.valid_from <= CAST(l.sold_at AS DATE) AND CAST(l.sold_at AS DATE) < h.valid_to
GROUP BY ALL
