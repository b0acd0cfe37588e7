-- uses: staged_fields
SELECT file_path, record_no, table_name, reason, column_name, record_text
FROM staged_fields WHERE reason IS NOT NULL
