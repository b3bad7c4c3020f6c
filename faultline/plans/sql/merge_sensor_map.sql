-- uses: exported_pairs
SELECT equipment_id, sensor_id, file_id FROM exported_pairs
QUALIFY rank() OVER (PARTITION BY sensor_id ORDER BY uploaded_at DESC, file_id DESC) = 1
UNION ALL
SELECT equipment_id, sensor_id, NULL FROM equipment_sensors ANTI JOIN exported_pairs USING (sensor_id)
