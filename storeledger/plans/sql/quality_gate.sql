-- uses: typed_lines
WITH r AS (
  SELECT
    count(*) AS c_parsed, count(*) FILTER (WHERE bad_line IS NOT NULL) AS f_parsed,
    count(*) FILTER (WHERE bad_line IS NULL) AS c_rest,
    count(*) FILTER (WHERE bad_line IS NULL AND line_uuid IS NULL) AS f_uuid,
    count(*) FILTER (WHERE bad_line IS NULL AND t_sold_at IS NULL) AS f_sold,
    count(*) FILTER (WHERE bad_line IS NULL AND t_quantity IS NULL) AS f_qty,
    count(*) FILTER (WHERE bad_line IS NULL AND t_unit_price IS NULL) AS f_price,
    count(*) FILTER (WHERE bad_line IS NULL AND t_line_total IS NULL) AS f_total,
    count(*) FILTER (WHERE bad_line IS NULL AND (t_shop_code IS NULL OR t_shop_code NOT IN (SELECT shop_code FROM shops WHERE shop_code IS NOT NULL))) AS f_shop,
    count(*) FILTER (WHERE bad_line IS NULL AND sku IS NULL) AS f_sku,
    count(*) FILTER (WHERE bad_line IS NULL AND sku IS NOT NULL) AS c_cat,
    count(*) FILTER (WHERE bad_line IS NULL AND sku IS NOT NULL AND sku NOT IN (SELECT sku FROM product_catalog WHERE sku IS NOT NULL)) AS f_cat,
    count(*) FILTER (WHERE bad_line IS NULL AND card_no IS NOT NULL) AS c_card,
    count(*) FILTER (WHERE bad_line IS NULL AND card_no IS NOT NULL AND NOT regexp_full_match(trim(card_no), '[0-9]{16}')) AS f_card,
    count(*) FILTER (WHERE bad_line IS NULL AND t_quantity IS NOT NULL AND t_unit_price IS NOT NULL AND t_line_total IS NOT NULL AND t_discount_pct IS NOT NULL) AS c_tot,
    count(*) FILTER (WHERE bad_line IS NULL AND t_quantity IS NOT NULL AND t_unit_price IS NOT NULL AND t_line_total IS NOT NULL AND t_discount_pct IS NOT NULL
                     AND abs(t_line_total - t_quantity * t_unit_price * (100 - t_discount_pct) / 100) > 0.01) AS f_tot
  FROM typed_lines
), u AS (
  SELECT * FROM (VALUES
    ('parsed', 'error', 1), ('uuid_present', 'error', 2), ('sold_at_valid', 'error', 3),
    ('quantity_valid', 'error', 4), ('unit_price_valid', 'error', 5), ('line_total_valid', 'error', 6),
    ('shop_known', 'error', 7), ('sku_present', 'error', 8), ('sku_in_catalog', 'warning', 9),
    ('card_format', 'warning', 10), ('total_consistent', 'warning', 11)) v(rule, severity, k)
), x AS (
  SELECT u.rule, u.severity,
    CASE u.k WHEN 1 THEN c_parsed WHEN 9 THEN c_cat WHEN 10 THEN c_card WHEN 11 THEN c_tot ELSE c_rest END AS n_checked,
    CASE u.k WHEN 1 THEN f_parsed WHEN 2 THEN f_uuid WHEN 3 THEN f_sold WHEN 4 THEN f_qty WHEN 5 THEN f_price
             WHEN 6 THEN f_total WHEN 7 THEN f_shop WHEN 8 THEN f_sku WHEN 9 THEN f_cat WHEN 10 THEN f_card ELSE f_tot END AS n_failed
  FROM u, r
)
SELECT 'till_lines' AS table_name, rule, severity, n_checked, n_failed,
       CASE WHEN n_checked > 0 THEN 1 - n_failed / n_checked END AS pass_rate,
       coalesce(severity = 'error' AND n_checked > 0 AND 1 - n_failed / n_checked < 0.99, false) AS stop
FROM x
