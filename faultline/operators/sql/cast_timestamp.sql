-- uses: parsed_lines
SELECT file_name, uploaded_at, line_no, event_timestamp FROM parsed_lines
