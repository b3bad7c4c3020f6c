-- uses: parsed_lines
SELECT file_name, uploaded_at, line_no, sensor_id FROM parsed_lines
