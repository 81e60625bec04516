-- uses: sales_lines
SELECT *, CAST(sold_at AS DATE) AS sale_date, CAST(date_trunc('month', sold_at) AS DATE) AS sale_month,
       CAST(sign(CAST(line_total * 100 AS BIGINT) * CAST(vat_rate * 100 AS BIGINT))
            * ((abs(CAST(line_total * 100 AS BIGINT) * CAST(vat_rate * 100 AS BIGINT)) * 2 + (100 + CAST(vat_rate * 100 AS BIGINT)))
               // (2 * (100 + CAST(vat_rate * 100 AS BIGINT)))) AS DECIMAL(18,0)) * 0.01 AS vat_amount
FROM sales_lines
