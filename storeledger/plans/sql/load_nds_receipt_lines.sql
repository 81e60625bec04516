-- uses: sales_lines
SELECT * FROM sales_lines
