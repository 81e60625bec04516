-- uses: web_orders
SELECT CAST(date_trunc('month', created_at) AS DATE) AS created_month, count(*) AS n_orders,
       count(*) FILTER (WHERE status = 'paid') AS n_paid, count(*) FILTER (WHERE status = 'delivered') AS n_delivered,
       count(*) FILTER (WHERE status = 'cancelled') AS n_cancelled, count(*) FILTER (WHERE status = 'refunded') AS n_refunded,
       count(*) FILTER (WHERE coalesce(status, '') NOT IN ('paid', 'delivered', 'cancelled', 'refunded')) AS n_other,
       count(*) FILTER (WHERE status IN ('cancelled', 'refunded')) / count(*) AS cancel_rate,
       CAST(coalesce(sum(order_total) FILTER (WHERE status IN ('paid', 'delivered')), 0) AS DECIMAL(28,2)) AS revenue
FROM web_orders GROUP BY ALL
