-- uses: line_fates, merge_sensor_map, merge_equipment
SELECT file_name, uploaded_at, line_no, equipment_id, code, group_name, sensor_id,
       event_timestamp, temperature, vibration
FROM line_fates JOIN merge_sensor_map USING (sensor_id) JOIN merge_equipment USING (equipment_id)
WHERE n_rows = 0
