-- uses: exported_sensor_lines
SELECT DISTINCT * FROM exported_sensor_lines WHERE equipment_id IS NOT NULL AND sensor_id IS NOT NULL
