WITH m AS (SELECT *,
    coalesce(
      CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(birth_date), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(trim(birth_date), '%d.%m.%Y') END) AS bd
  FROM member_snapshots),
r AS (
  SELECT 'card_format' AS rule, 'error' AS severity, count(*) AS n_checked,
         count(*) FILTER (WHERE card_no IS NULL OR NOT regexp_full_match(card_no, '[0-9]{16}')) AS n_failed FROM m
  UNION ALL SELECT 'tier_allowed', 'error', count(tier), count(*) FILTER (WHERE lower(trim(tier)) NOT IN ('basic', 'silver', 'gold', 'platinum')) FROM m
  UNION ALL SELECT 'city_present', 'warning', count(*), count(*) FILTER (WHERE city IS NULL OR trim(city) IN ('N/A', '-', '')) FROM m
  UNION ALL SELECT 'gender_allowed', 'warning', count(gender), count(*) FILTER (WHERE upper(trim(gender)) NOT IN ('M', 'F')) FROM m
  UNION ALL SELECT 'email_pattern', 'warning', count(email), count(*) FILTER (WHERE NOT regexp_full_match(email, '[^@]+@[^@]*\.[^@]*')) FROM m
  UNION ALL SELECT 'birth_date_valid', 'warning', count(birth_date), count(*) FILTER (WHERE birth_date IS NOT NULL AND bd IS NULL) FROM m
  UNION ALL SELECT 'signup_before_snapshot', 'error', count(*) FILTER (WHERE signup_date IS NOT NULL AND snapshot_date IS NOT NULL),
                   count(*) FILTER (WHERE signup_date > snapshot_date) FROM m)
SELECT 'member_snapshots' AS table_name, rule, severity, n_checked, n_failed,
       CASE WHEN n_checked > 0 THEN 1 - n_failed / n_checked END AS pass_rate,
       coalesce(severity = 'error' AND n_checked > 0 AND 1 - n_failed / n_checked < 0.99, false) AS stop
FROM r
