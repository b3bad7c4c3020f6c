-- uses: old_and_new_rows
SELECT equipment_id, event_timestamp::DATE AS event_date, count(*) AS n_rows,
       count(DISTINCT event_timestamp) AS n_failures, count(DISTINCT sensor_id) AS n_sensors,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
       max(vibration) FILTER (isfinite(vibration)) AS max_vibration,
       bool_or(is_new) AS refreshed
FROM old_and_new_rows
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
