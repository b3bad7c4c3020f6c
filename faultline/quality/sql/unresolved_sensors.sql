-- uses: line_fates
SELECT sensor_id, reason, count(*) AS n_lines, count(DISTINCT (file_name, uploaded_at)) AS n_uploads,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM line_fates
WHERE sensor_id IS NOT NULL AND n_rows = 0
GROUP BY ALL
