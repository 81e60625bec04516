SELECT snapshot_date, card_no, tier, city, email FROM (
  SELECT snapshot_date, card_no, lower(trim(tier)) AS tier,
         CASE WHEN trim(city) IN ('N/A', '-', '') THEN NULL ELSE trim(city) END AS city,
         CASE WHEN lower(trim(email)) = '' THEN NULL ELSE lower(trim(email)) END AS email
  FROM member_snapshots)
QUALIFY row_number() OVER (PARTITION BY snapshot_date, card_no ORDER BY tier NULLS LAST, city NULLS LAST, email NULLS LAST) = 1
