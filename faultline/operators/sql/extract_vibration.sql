-- uses: field_texts
SELECT file_name, uploaded_at, line_no, vibration FROM field_texts
