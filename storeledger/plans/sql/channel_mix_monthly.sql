-- uses: channels
SELECT CAST(date_trunc('month', sale_ts) AS DATE) AS sale_month, channel, count(DISTINCT receipt_id) AS n_orders, count(*) AS n_lines,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM channels WHERE NOT (channel = 'web' AND coalesce(status, '') IN ('cancelled', 'refunded')) GROUP BY ALL
