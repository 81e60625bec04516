WITH b AS (
  SELECT snapshot_date, card_no,
    CASE WHEN full_name IS NOT NULL THEN array_to_string(list_transform(string_split(trim(regexp_replace(full_name, '\s+', ' ', 'g')), ' '),
         lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS full_name,
    nullif(upper(trim(gender)), '') AS gender,
    coalesce(
      CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(birth_date), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(trim(birth_date), '%d.%m.%Y') AS DATE) END) AS birth_date,
    CASE WHEN trim(city) NOT IN ('N/A', '-', '') THEN trim(city) END AS city,
    lower(trim(tier)) AS tier, nullif(lower(trim(email)), '') AS email, phone, signup_date, marketing_opt_in
  FROM member_snapshots)
SELECT card_no, full_name, gender, birth_date, city, tier, email, phone, signup_date, marketing_opt_in,
       min(snapshot_date) OVER (PARTITION BY card_no) AS first_seen, max(snapshot_date) OVER (PARTITION BY card_no) AS last_seen,
       max(snapshot_date) OVER (PARTITION BY card_no) = (SELECT max(snapshot_date) FROM member_snapshots) AS is_active
FROM b
QUALIFY row_number() OVER (PARTITION BY card_no ORDER BY snapshot_date DESC, tier NULLS LAST, city NULLS LAST, email NULLS LAST, full_name NULLS LAST,
  gender NULLS LAST, birth_date NULLS LAST, phone NULLS LAST, signup_date NULLS LAST, marketing_opt_in NULLS LAST) = 1
