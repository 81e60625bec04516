-- uses: receipts
WITH c AS (SELECT CAST(receipt_total * 100 AS BIGINT) AS v FROM receipts),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM c),
h AS (SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least((v - lo) * 20 // (hi - lo), 19) END AS INTEGER) AS bin, count(*) AS n FROM c, b GROUP BY 1)
SELECT CAST(g.i AS INTEGER) AS bin, lo / 100.0 + g.i * ((hi - lo) / 100.0 / 20) AS lower,
       lo / 100.0 + (g.i + 1) * ((hi - lo) / 100.0 / 20) AS upper, coalesce(h.n, 0) AS n
FROM range(20) g(i) CROSS JOIN b LEFT JOIN h ON h.bin = g.i
