-- uses: field_texts
SELECT file_name, uploaded_at, line_no, sensor_id FROM field_texts
