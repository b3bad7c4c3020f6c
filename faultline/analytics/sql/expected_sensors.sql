SELECT DISTINCT * FROM equipment_sensors WHERE equipment_id IS NOT NULL AND sensor_id IS NOT NULL
