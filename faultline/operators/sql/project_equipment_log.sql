-- uses: enrich_readings
SELECT * EXCLUDE (file_name, uploaded_at, line_no) FROM enrich_readings
