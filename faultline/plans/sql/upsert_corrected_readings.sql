-- uses: history, enrich_readings
WITH stored AS (
    SELECT *, true AS found FROM history
    WHERE event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY equipment_id, sensor_id, event_timestamp
                               ORDER BY temperature DESC NULLS LAST, vibration DESC NULLS LAST) = 1
), incoming AS (
    SELECT *, true AS found FROM enrich_readings
    WHERE event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY equipment_id, sensor_id, event_timestamp
                               ORDER BY uploaded_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT equipment_id, sensor_id, event_timestamp,
       CASE WHEN i.found THEN i.temperature ELSE s.temperature END AS temperature,
       CASE WHEN i.found THEN i.vibration ELSE s.vibration END AS vibration,
       CASE WHEN i.found AND s.found THEN 'updated' WHEN i.found THEN 'inserted' ELSE 'history' END AS origin
FROM stored AS s FULL JOIN incoming AS i USING (equipment_id, sensor_id, event_timestamp)
