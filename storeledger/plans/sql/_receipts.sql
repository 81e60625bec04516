-- uses: sales_lines
SELECT receipt_id, min(shop_code) AS shop_code, min(sold_at) AS sold_at, min(card_no) AS card_no,
       min(payment_type) AS payment_type, CAST(count(*) AS INTEGER) AS n_lines,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS receipt_total,
       list_filter([
         CASE WHEN count(DISTINCT shop_code) > 1 THEN 'shop_code' END,
         CASE WHEN count(DISTINCT sold_at) > 1 THEN 'sold_at' END,
         CASE WHEN count(DISTINCT card_no) > 1 THEN 'card_no' END,
         CASE WHEN count(DISTINCT payment_type) > 1 THEN 'payment_type' END], lambda x: x IS NOT NULL) AS conflicts
FROM sales_lines GROUP BY receipt_id
