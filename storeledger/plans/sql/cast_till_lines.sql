-- uses: typed_lines
SELECT export_file, line_no, line_uuid, receipt_id, t_line_seq AS line_seq, t_sold_at AS sold_at,
       t_shop_code AS shop_code, t_card_no AS card_no, sku, t_quantity AS quantity, t_unit_price AS unit_price,
       t_discount_pct AS discount_pct, t_line_total AS line_total, t_vat_rate AS vat_rate,
       t_payment_type AS payment_type,
       list_filter([
         CASE WHEN bad_line IS NULL AND line_seq IS NOT NULL AND t_line_seq IS NULL THEN 'line_seq' END,
         CASE WHEN bad_line IS NULL AND sold_at IS NOT NULL AND t_sold_at IS NULL THEN 'sold_at' END,
         CASE WHEN bad_line IS NULL AND card_no IS NOT NULL AND t_card_no IS NULL THEN 'card_no' END,
         CASE WHEN bad_line IS NULL AND quantity IS NOT NULL AND t_quantity IS NULL THEN 'quantity' END,
         CASE WHEN bad_line IS NULL AND unit_price IS NOT NULL AND t_unit_price IS NULL THEN 'unit_price' END,
         CASE WHEN bad_line IS NULL AND discount_pct IS NOT NULL AND t_discount_pct IS NULL THEN 'discount_pct' END,
         CASE WHEN bad_line IS NULL AND line_total IS NOT NULL AND t_line_total IS NULL THEN 'line_total' END,
         CASE WHEN bad_line IS NULL AND vat_rate IS NOT NULL AND t_vat_rate IS NULL THEN 'vat_rate' END
       ], lambda x: x IS NOT NULL) AS cast_errors
FROM typed_lines
