SELECT t.*,
  CASE WHEN bad_line IS NULL AND regexp_full_match(replace(trim(line_seq), ',', '.'), '(-?[0-9]+)(\.0+)?')
       THEN TRY_CAST(regexp_extract(replace(trim(line_seq), ',', '.'), '^(-?[0-9]+)', 1) AS INTEGER) END AS t_line_seq,
  CASE WHEN bad_line IS NULL THEN coalesce(
       CASE WHEN regexp_full_match(trim(sold_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(trim(sold_at), '%Y-%m-%d %H:%M:%S') END,
       CASE WHEN regexp_full_match(trim(sold_at), '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(trim(sold_at), '%d.%m.%Y %H:%M') END) END AS t_sold_at,
  CASE WHEN bad_line IS NULL AND regexp_full_match(trim(card_no), '[0-9]{16}') THEN trim(card_no) END AS t_card_no,
  CASE WHEN bad_line IS NULL AND regexp_full_match(replace(trim(quantity), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(replace(trim(quantity), ',', '.') AS DECIMAL(12,3)) END AS t_quantity,
  CASE WHEN bad_line IS NULL AND regexp_full_match(replace(trim(unit_price), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2)) END AS t_unit_price,
  CASE WHEN bad_line IS NULL AND regexp_full_match(replace(trim(discount_pct), ',', '.'), '(-?[0-9]+)(\.0+)?')
       THEN TRY_CAST(regexp_extract(replace(trim(discount_pct), ',', '.'), '^(-?[0-9]+)', 1) AS INTEGER) END AS t_discount_pct,
  CASE WHEN bad_line IS NULL AND regexp_full_match(replace(trim(line_total), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(replace(trim(line_total), ',', '.') AS DECIMAL(18,2)) END AS t_line_total,
  CASE WHEN bad_line IS NULL AND regexp_full_match(replace(trim(vat_rate), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(replace(trim(vat_rate), ',', '.') AS DECIMAL(4,2)) END AS t_vat_rate,
  CASE WHEN bad_line IS NULL THEN upper(trim(shop_code)) END AS t_shop_code,
  CASE WHEN bad_line IS NULL THEN lower(trim(payment_type)) END AS t_payment_type
FROM till_lines t
