-- uses: typed_lines
SELECT *, CASE WHEN len(failed_rules) = 0 THEN 'good' ELSE 'bad' END AS side
FROM (
  SELECT tl.*,
    list_filter([
      CASE WHEN bad_line IS NOT NULL THEN 'parsed' END,
      CASE WHEN bad_line IS NULL AND line_uuid IS NULL THEN 'uuid_present' END,
      CASE WHEN bad_line IS NULL AND t_sold_at IS NULL THEN 'sold_at_valid' END,
      CASE WHEN bad_line IS NULL AND t_quantity IS NULL THEN 'quantity_valid' END,
      CASE WHEN bad_line IS NULL AND t_unit_price IS NULL THEN 'unit_price_valid' END,
      CASE WHEN bad_line IS NULL AND t_line_total IS NULL THEN 'line_total_valid' END,
      CASE WHEN bad_line IS NULL AND (t_shop_code IS NULL OR t_shop_code NOT IN (SELECT shop_code FROM shops WHERE shop_code IS NOT NULL)) THEN 'shop_known' END,
      CASE WHEN bad_line IS NULL AND sku IS NULL THEN 'sku_present' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM typed_lines tl
)
