-- uses: web_lines
SELECT * FROM web_lines
