-- uses: receipts
SELECT shop_code, CAST(date_trunc('month', sold_at) AS DATE) AS sale_month, count(*) AS n_receipts,
       count(card_no) AS n_card_receipts, count(card_no) / count(*) AS card_share,
       CAST(coalesce(sum(receipt_total) FILTER (WHERE card_no IS NOT NULL), 0) AS DECIMAL(28,2)) AS card_revenue
FROM receipts GROUP BY ALL
