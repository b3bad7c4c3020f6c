-- uses: enrich_readings
WITH told AS (
    SELECT u.file_name, u.uploaded_at, u.line_no, u.equipment_id, u.sensor_id,
           arg_max(d.event_timestamp, d.line_no) FILTER (d.line_no < u.line_no) AS earlier,
           arg_min(d.event_timestamp, d.line_no) FILTER (d.line_no > u.line_no) AS later
    FROM (FROM enrich_readings WHERE event_timestamp IS NULL) AS u
    LEFT JOIN (FROM enrich_readings WHERE event_timestamp IS NOT NULL) AS d
        ON (d.file_name, d.uploaded_at, d.equipment_id) = (u.file_name, u.uploaded_at, u.equipment_id)
        AND abs(d.line_no - u.line_no) <= 3
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier, later),
       CASE WHEN earlier <> later THEN NULL ELSE coalesce(earlier, later) END AS event_timestamp,
       CASE WHEN earlier = later THEN 'enclosed' WHEN earlier <> later THEN 'ambiguous'
            WHEN earlier IS NULL AND later IS NULL THEN 'isolated' ELSE 'adjacent' END AS basis
FROM told
