-- uses: sales_lines, member_history
SELECT l.line_uuid, l.card_no, CAST(l.sold_at AS DATE) AS sale_date, h.tier, h.city, h.card_no IS NOT NULL AS resolved
FROM sales_lines l LEFT JOIN member_history h
  ON l.card_no = h.card_no AND h.valid_from <= CAST(l.sold_at AS DATE) AND CAST(l.sold_at AS DATE) < h.valid_to
WHERE l.card_no IS NOT NULL
