-- uses: field_texts, parsed_lines
WITH verdicts AS (
    SELECT uploaded_at::DATE AS upload_date,
           unnest(['event_timestamp', 'sensor_id', 'temperature', 'vibration']) AS field,
           unnest([t.event_timestamp, t.sensor_id, t.temperature, t.vibration]) AS found,
           unnest([p.event_timestamp IS NULL, p.sensor_id IS NULL, p.temperature IS NULL, p.vibration IS NULL]) AS lost
    FROM field_texts AS t JOIN parsed_lines AS p USING (file_name, uploaded_at, line_no)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY upload_date, field, found) AS n_alike FROM verdicts
)
SELECT upload_date, field, count(*) AS n_lines,
       count(*) FILTER (found = '') AS n_absent,
       count(*) FILTER (found <> '' AND lost) AS n_unconvertible,
       count(*) FILTER (NOT lost) AS n_parsed,
       first(found ORDER BY n_alike DESC, found) FILTER (found <> '' AND lost) AS common_bad_text
FROM counted
GROUP BY ALL
