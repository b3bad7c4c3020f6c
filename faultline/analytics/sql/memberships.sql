SELECT DISTINCT equipment_id, group_name FROM equipment WHERE equipment_id IS NOT NULL AND group_name IS NOT NULL
