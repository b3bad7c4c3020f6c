-- uses: expected_sensors
WITH RECURSIVE reachable (equipment_id, other) AS (
    SELECT equipment_id, equipment_id FROM expected_sensors
    UNION
    SELECT r.equipment_id, b.equipment_id
    FROM reachable AS r
    JOIN expected_sensors AS a ON a.equipment_id = r.other
    JOIN expected_sensors AS b ON b.sensor_id = a.sensor_id
), clusters AS (
    SELECT equipment_id, min(other) AS cluster_id FROM reachable GROUP BY ALL
), sizes AS (
    SELECT cluster_id, count(DISTINCT equipment_id) AS n_equipment, count(DISTINCT sensor_id) AS n_sensors
    FROM clusters JOIN expected_sensors USING (equipment_id)
    GROUP BY ALL
)
SELECT * FROM clusters JOIN sizes USING (cluster_id)
