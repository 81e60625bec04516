-- uses: member_diff
WITH x AS (SELECT *, list_position(['basic', 'silver', 'gold', 'platinum'], old_tier) AS o,
                     list_position(['basic', 'silver', 'gold', 'platinum'], new_tier) AS n FROM member_diff)
SELECT to_date, count(*) FILTER (WHERE change = 'inserted') AS n_inserted, count(*) FILTER (WHERE change = 'updated') AS n_updated,
       count(*) FILTER (WHERE change = 'deleted') AS n_deleted, count(*) FILTER (WHERE change = 'unchanged') AS n_unchanged,
       count(*) FILTER (WHERE change = 'updated' AND n > o) AS n_tier_up,
       count(*) FILTER (WHERE change = 'updated' AND n < o) AS n_tier_down
FROM x GROUP BY to_date
