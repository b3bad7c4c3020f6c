-- uses: finite_history
SELECT equipment_id, event_timestamp, sum(n)::BIGINT AS n_rows, count(DISTINCT sensor_id) AS n_sensors,
       min(temperature) AS min_temperature, avg(temperature) AS mean_temperature, max(temperature) AS max_temperature,
       min(vibration) AS min_vibration, avg(vibration) AS mean_vibration, max(vibration) AS max_vibration
FROM (SELECT * EXCLUDE (code, group_name), count(*) AS n FROM finite_history GROUP BY ALL)
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
