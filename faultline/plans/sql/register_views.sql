SELECT 'cleaned_logs' AS view_name, count(*) AS n_rows FROM log_lines
UNION ALL SELECT 'equipment_sensors', count(*) FROM equipment_sensors
UNION ALL SELECT 'equipment', count(*) FROM equipment
