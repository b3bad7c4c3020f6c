-- uses: field_texts
SELECT file_name, uploaded_at, line_no, event_timestamp FROM field_texts
