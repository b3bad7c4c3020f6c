-- uses: parsed_lines, join_equipment_sensors
SELECT *,
       (SELECT count(*) FROM join_equipment_sensors AS c WHERE c.sensor_id = l.sensor_id) AS n_rows,
       CASE WHEN sensor_id IS NULL THEN 'no_sensor'
            WHEN NOT EXISTS (FROM equipment_sensors AS m WHERE m.sensor_id = l.sensor_id) THEN 'unmapped_sensor'
            WHEN NOT EXISTS (FROM join_equipment_sensors AS c WHERE c.sensor_id = l.sensor_id) THEN 'unknown_equipment'
       END AS reason
FROM parsed_lines AS l
