-- uses: parsed_lines, join_equipment_sensors
SELECT file_name, uploaded_at, line_no, equipment_id, code, group_name, sensor_id,
       event_timestamp, temperature, vibration
FROM parsed_lines JOIN join_equipment_sensors USING (sensor_id)
