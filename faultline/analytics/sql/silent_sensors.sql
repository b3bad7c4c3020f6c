-- uses: history, failures, expected_sensors
WITH reports AS (
    SELECT equipment_id, sensor_id, max(event_timestamp) AS last_reported
    FROM expected_sensors LEFT JOIN history USING (equipment_id, sensor_id)
    GROUP BY ALL
)
SELECT equipment_id, sensor_id, last_reported, min(event_timestamp) AS first_missed, count(*) AS n_missed
FROM reports JOIN failures USING (equipment_id)
WHERE last_reported IS NULL OR event_timestamp > last_reported
GROUP BY ALL
HAVING count(*) >= 3
