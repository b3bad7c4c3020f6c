SELECT 'equipment_repeated' AS issue, equipment_id AS id, count(*) AS n_rows
FROM equipment WHERE equipment_id IS NOT NULL GROUP BY equipment_id HAVING count(DISTINCT (code, group_name)) < count(*)
UNION ALL
SELECT 'equipment_conflict', equipment_id, count(*)
FROM equipment WHERE equipment_id IS NOT NULL GROUP BY equipment_id HAVING count(DISTINCT (code, group_name)) > 1
UNION ALL
SELECT 'equipment_without_sensors', equipment_id, count(*)
FROM equipment ANTI JOIN (FROM equipment_sensors WHERE sensor_id IS NOT NULL) USING (equipment_id)
WHERE equipment_id IS NOT NULL GROUP BY equipment_id
UNION ALL
SELECT 'equipment_unknown', equipment_id, count(*)
FROM equipment_sensors ANTI JOIN equipment USING (equipment_id) WHERE equipment_id IS NOT NULL GROUP BY equipment_id
UNION ALL
SELECT 'sensor_repeated', sensor_id, count(*)
FROM equipment_sensors WHERE sensor_id IS NOT NULL
GROUP BY sensor_id HAVING count(DISTINCT (equipment_id, sensor_id)) < count(*)
UNION ALL
SELECT 'sensor_shared', sensor_id, count(*)
FROM equipment_sensors WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING count(DISTINCT equipment_id) > 1
UNION ALL
SELECT 'equipment_null_id', NULL, count(*) FROM equipment WHERE equipment_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'map_null_id', NULL, count(*)
FROM equipment_sensors WHERE equipment_id IS NULL OR sensor_id IS NULL HAVING count(*) > 0
