-- uses: member_states
WITH d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date FROM (SELECT DISTINCT snapshot_date FROM member_states)),
o AS (SELECT d.snapshot_date AS from_date, d.next_date AS to_date, m.card_no, m.tier, m.city, m.email
      FROM member_states m JOIN d ON m.snapshot_date = d.snapshot_date WHERE d.next_date IS NOT NULL),
n AS (SELECT d.snapshot_date AS from_date, d.next_date AS to_date, m.card_no, m.tier, m.city, m.email
      FROM member_states m JOIN d ON m.snapshot_date = d.next_date)
SELECT coalesce(o.from_date, n.from_date) AS from_date, coalesce(o.to_date, n.to_date) AS to_date,
       coalesce(o.card_no, n.card_no) AS card_no,
       CASE WHEN o.card_no IS NULL THEN 'inserted' WHEN n.card_no IS NULL THEN 'deleted'
            WHEN o.tier IS NOT DISTINCT FROM n.tier AND o.city IS NOT DISTINCT FROM n.city AND o.email IS NOT DISTINCT FROM n.email THEN 'unchanged'
            ELSE 'updated' END AS change,
       o.tier AS old_tier, n.tier AS new_tier
FROM o FULL OUTER JOIN n ON o.from_date = n.from_date AND o.card_no = n.card_no
