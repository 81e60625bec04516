-- uses: nds_products
SELECT * FROM nds_products
