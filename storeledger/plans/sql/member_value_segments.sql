-- uses: channels, members
WITH c AS (
  SELECT card_no, CAST(max(sale_ts) AS DATE) AS last_purchase,
         count(DISTINCT CASE WHEN channel = 'till' THEN receipt_id END) + count(DISTINCT CASE WHEN channel = 'web' THEN receipt_id END) AS n_orders,
         CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
  FROM channels WHERE card_no IS NOT NULL AND NOT (channel = 'web' AND coalesce(status, '') IN ('cancelled', 'refunded')) GROUP BY card_no)
SELECT c.card_no, m.tier, last_purchase, n_orders, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM c LEFT JOIN members m ON c.card_no = m.card_no
