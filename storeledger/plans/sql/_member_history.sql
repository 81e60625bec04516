-- uses: member_states
WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS idx FROM (SELECT DISTINCT snapshot_date FROM member_states)),
s AS (SELECT m.*, d.idx FROM member_states m JOIN d USING (snapshot_date)),
f AS (SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                       OR NOT (tier IS NOT DISTINCT FROM lag(tier) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w
                               AND email IS NOT DISTINCT FROM lag(email) OVER w) THEN 1 ELSE 0 END AS st
      FROM s WINDOW w AS (PARTITION BY card_no ORDER BY idx)),
v AS (SELECT *, sum(st) OVER (PARTITION BY card_no ORDER BY idx ROWS UNBOUNDED PRECEDING) AS ver FROM f),
g AS (SELECT card_no, ver, min(snapshot_date) AS valid_from, max(idx) AS last_idx,
             any_value(tier) AS tier, any_value(city) AS city, any_value(email) AS email FROM v GROUP BY card_no, ver)
SELECT card_no, valid_from, coalesce(d.snapshot_date, DATE '9999-12-31') AS valid_to, d.snapshot_date IS NULL AS is_current,
       tier, city, email
FROM g LEFT JOIN d ON d.idx = g.last_idx + 1
