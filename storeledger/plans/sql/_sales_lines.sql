-- uses: classified
SELECT line_uuid, receipt_id, t_line_seq AS line_seq, t_sold_at AS sold_at, t_shop_code AS shop_code,
       t_card_no AS card_no, sku, t_quantity AS quantity, t_unit_price AS unit_price,
       t_discount_pct AS discount_pct, t_line_total AS line_total, t_vat_rate AS vat_rate,
       CASE WHEN t_payment_type IN ('card', 'cash', 'sbp', 'gift') THEN t_payment_type END AS payment_type,
       export_file
FROM classified
WHERE side = 'good'
QUALIFY row_number() OVER (PARTITION BY line_uuid ORDER BY export_file, line_no) = 1
