-- uses: join_equipment_sensors
SELECT *, count(sensor_id) OVER (PARTITION BY sensor_id) AS fan_out FROM join_equipment_sensors
