-- uses: parsed_lines
SELECT trim(regexp_replace(regexp_replace(line, '\d+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ') AS shape,
       count(*) AS n_lines,
       count(*) FILTER (
           event_timestamp IS NOT NULL AND sensor_id IS NOT NULL AND temperature IS NOT NULL AND vibration IS NOT NULL
       ) AS n_complete,
       min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at
FROM parsed_lines
GROUP BY ALL
