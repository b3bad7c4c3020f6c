-- uses: line_fates
SELECT file_name, uploaded_at, line_no, line, sensor_id,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank' ELSE reason END AS reason
FROM line_fates
WHERE n_rows = 0
