-- uses: exported_sensor_lines
SELECT file_id, equipment_id, sensor_id FROM exported_sensor_lines
