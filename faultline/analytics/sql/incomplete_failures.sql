-- uses: history, failures, expected_sensors
SELECT equipment_id, event_timestamp, n_expected, count(*) AS n_missing,
       string_agg(sensor_id::VARCHAR, ',' ORDER BY sensor_id) AS missing_sensors
FROM failures
JOIN (SELECT *, count(*) OVER (PARTITION BY equipment_id) AS n_expected FROM expected_sensors) USING (equipment_id)
ANTI JOIN history USING (equipment_id, event_timestamp, sensor_id)
GROUP BY ALL
