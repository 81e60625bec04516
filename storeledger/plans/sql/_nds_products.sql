WITH v AS (SELECT DISTINCT * FROM product_catalog)
SELECT sku, trim(regexp_replace(product_name, '\s+', ' ', 'g')) AS product_name, category, subcategory, brand,
       pack_size, sold_by_weight, CAST(list_price AS DECIMAL(18,2)) AS list_price, CAST(vat_rate AS DECIMAL(4,2)) AS vat_rate,
       is_active, updated_at, CAST(n_versions AS INTEGER) AS n_versions
FROM (SELECT *, count(*) OVER (PARTITION BY sku) AS n_versions FROM v)
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC, list_price DESC, product_name DESC,
        category DESC, subcategory DESC, brand DESC, pack_size DESC, sold_by_weight DESC, vat_rate DESC,
        is_active DESC, description DESC) = 1
