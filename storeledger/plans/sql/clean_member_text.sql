WITH b AS (
  SELECT *, coalesce(
      CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(birth_date), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(trim(birth_date), '%d.%m.%Y') AS DATE) END) AS bd
  FROM member_snapshots)
SELECT snapshot_date, card_no,
       CASE WHEN full_name IS NOT NULL THEN array_to_string(list_transform(string_split(trim(regexp_replace(full_name, '\s+', ' ', 'g')), ' '),
            lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS full_name,
       CASE WHEN upper(trim(gender)) = '' THEN NULL ELSE upper(trim(gender)) END AS gender,
       bd AS birth_date,
       CASE WHEN trim(city) IN ('N/A', '-', '') THEN NULL ELSE trim(city) END AS city,
       lower(trim(tier)) AS tier,
       CASE WHEN lower(trim(email)) = '' THEN NULL ELSE lower(trim(email)) END AS email,
       CASE WHEN birth_date IS NOT NULL AND bd IS NULL THEN ['birth_date'] ELSE []::VARCHAR[] END AS cast_errors
FROM b
