-- uses: sales_days
SELECT *, quantity < 0 AS is_refund, card_no IS NOT NULL AS has_card, coalesce(discount_pct > 0, false) AS on_promo FROM sales_days
