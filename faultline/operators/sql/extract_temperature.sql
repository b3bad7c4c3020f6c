-- uses: field_texts
SELECT file_name, uploaded_at, line_no, temperature FROM field_texts
