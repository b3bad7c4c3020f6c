SELECT equipment_id, code, group_name, sensor_id FROM equipment JOIN equipment_sensors USING (equipment_id)
