-- uses: sales_lines, receipts
WITH f AS (SELECT line_uuid, receipt_id, line_seq, shop_code, sold_at, card_no, payment_type, sku, quantity, unit_price, discount_pct, line_total, vat_rate FROM sales_lines),
r AS (SELECT l.line_uuid, l.receipt_id, l.line_seq, h.shop_code, h.sold_at, h.card_no, h.payment_type, l.sku, l.quantity, l.unit_price,
             l.discount_pct, l.line_total, l.vat_rate FROM sales_lines l JOIN receipts h ON l.receipt_id IS NOT DISTINCT FROM h.receipt_id)
SELECT (SELECT count(*) FROM f) AS n_flat, (SELECT count(*) FROM r) AS n_rejoined,
       (SELECT count(*) FROM (SELECT * FROM f EXCEPT ALL SELECT * FROM r)) AS n_lost,
       (SELECT count(*) FROM (SELECT * FROM r EXCEPT ALL SELECT * FROM f)) AS n_spurious,
       (SELECT count(*) FROM (SELECT * FROM f EXCEPT ALL SELECT * FROM r)) = 0 AND (SELECT count(*) FROM (SELECT * FROM r EXCEPT ALL SELECT * FROM f)) = 0 AS lossless
