-- uses: line_flags
SELECT payment_type, is_refund, has_card, on_promo,
       row_number() OVER (ORDER BY payment_type NULLS FIRST, is_refund, has_card, on_promo) AS flags_sk
FROM (SELECT DISTINCT payment_type, is_refund, has_card, on_promo FROM line_flags)
