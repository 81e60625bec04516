-- uses: channels
WITH bought AS (
  SELECT card_no, CAST(date_trunc('month', sale_ts) AS DATE) AS month, amount FROM channels
  WHERE card_no IS NOT NULL AND sale_ts IS NOT NULL AND quantity > 0 AND NOT (channel = 'web' AND coalesce(status, '') IN ('cancelled', 'refunded'))),
cohorts AS (SELECT card_no, min(month) AS cohort_month FROM bought GROUP BY card_no),
months AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM bought), (SELECT max(month) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       count(DISTINCT c.card_no) AS n_cards, count(DISTINCT b.card_no) AS n_active,
       CAST(coalesce(sum(b.amount), 0) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT b.card_no) / count(DISTINCT c.card_no) AS retention
FROM cohorts c JOIN months m ON m.month >= c.cohort_month LEFT JOIN bought b ON b.card_no = c.card_no AND b.month = m.month
GROUP BY c.cohort_month, m.month
