-- uses: history, parsed_lines, newest_machines
SELECT * FROM history
UNION ALL BY NAME
SELECT equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration,
       item ->> 'model' AS model, item ->> 'site' AS site
FROM parsed_lines JOIN equipment_sensors USING (sensor_id) JOIN newest_machines USING (equipment_id)
