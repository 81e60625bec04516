-- uses: classified
SELECT export_file, line_no, line_uuid, side, failed_rules FROM classified
