-- uses: parsed_lines
SELECT file_name, uploaded_at, line_no, temperature, vibration FROM parsed_lines
