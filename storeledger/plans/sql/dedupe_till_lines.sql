SELECT * FROM till_lines WHERE line_uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_uuid ORDER BY export_file, line_no) = 1
