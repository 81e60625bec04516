WITH c AS (SELECT payment_type, count(*) AS n FROM till_lines WHERE bad_line IS NULL GROUP BY ALL)
SELECT payment_type, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, payment_type ASC NULLS FIRST) AS INTEGER) AS rank
FROM c
