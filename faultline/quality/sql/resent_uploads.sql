-- uses: parsed_lines
WITH deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, event_timestamp, temperature, vibration
                                 ORDER BY uploaded_at, file_name) AS delivery_no
    FROM (SELECT DISTINCT * EXCLUDE (line, line_no) FROM parsed_lines)
    WHERE sensor_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT file_name, uploaded_at, count(delivery_no) AS n_readings, count(*) FILTER (delivery_no > 1) AS n_resent,
       CASE WHEN n_readings = 0 THEN 'empty' WHEN n_resent = 0 THEN 'new'
            WHEN n_resent = n_readings THEN 'duplicate' ELSE 'overlap' END AS verdict
FROM (SELECT DISTINCT file_name, uploaded_at FROM parsed_lines) LEFT JOIN deliveries USING (file_name, uploaded_at)
GROUP BY file_name, uploaded_at
