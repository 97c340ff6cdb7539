SELECT file_name, line_no, reason, text AS line_text FROM csv_rows WHERE reason IS NOT NULL
