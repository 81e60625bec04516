-- uses: line_flags, dim_product, dim_line_flags, member_history
WITH ds AS (SELECT shop_code, row_number() OVER (ORDER BY shop_code) AS shop_sk FROM shops),
dm AS (SELECT *, row_number() OVER (ORDER BY card_no, valid_from) AS member_sk FROM member_history)
SELECT l.line_uuid, CAST(strftime(l.sale_date, '%Y%m%d') AS INTEGER) AS date_key, l.receipt_id,
       coalesce(ds.shop_sk, -1) AS shop_sk, coalesce(dp.product_sk, -1) AS product_sk, coalesce(dm.member_sk, -1) AS member_sk,
       coalesce(f.flags_sk, -1) AS flags_sk, l.quantity, l.line_total AS revenue, CAST(l.vat_amount AS DECIMAL(18,2)) AS vat_amount,
       CAST(l.line_total - l.vat_amount AS DECIMAL(18,2)) AS net_revenue
FROM line_flags l
LEFT JOIN ds ON l.shop_code = ds.shop_code
LEFT JOIN dim_product dp ON l.sku = dp.sku
LEFT JOIN dim_line_flags f ON l.payment_type IS NOT DISTINCT FROM f.payment_type AND l.is_refund IS NOT DISTINCT FROM f.is_refund
     AND l.has_card = f.has_card AND l.on_promo = f.on_promo
LEFT JOIN dm ON l.card_no = dm.card_no AND dm.valid_from <= l.sale_date AND l.sale_date < dm.valid_to
