-- uses: parsed_lines
WITH moments AS (
    SELECT DISTINCT sensor_id, file_name, uploaded_at, event_timestamp
    FROM parsed_lines
    WHERE sensor_id IS NOT NULL AND event_timestamp IS NOT NULL
), owners AS (
    FROM equipment_sensors WHERE equipment_id IS NOT NULL
), orphans AS (
    FROM moments ANTI JOIN owners USING (sensor_id)
), machine_moments AS (
    SELECT DISTINCT equipment_id, file_name, uploaded_at, event_timestamp FROM moments JOIN owners USING (sensor_id)
), shared AS (
    SELECT sensor_id, equipment_id, count(*) AS n
    FROM orphans JOIN machine_moments USING (file_name, uploaded_at, event_timestamp)
    GROUP BY ALL
)
SELECT sensor_id, n_moments, first(equipment_id ORDER BY n DESC, equipment_id) AS equipment_id,
       coalesce(max(n), 0) AS n_shared, count(n) AS n_candidates
FROM (SELECT sensor_id, count(*) AS n_moments FROM orphans GROUP BY ALL) LEFT JOIN shared USING (sensor_id)
GROUP BY sensor_id, n_moments
