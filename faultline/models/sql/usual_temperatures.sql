-- uses: finite_history
WITH highest AS (
    SELECT equipment_id, sensor_id, event_timestamp, max(temperature) AS measured FROM finite_history GROUP BY ALL
), earlier AS (
    SELECT equipment_id, sensor_id, median(measured) AS usual
    FROM highest
    WHERE event_timestamp < TIMESTAMP '2023-12-01' AND measured IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM highest JOIN earlier USING (equipment_id, sensor_id) WHERE event_timestamp >= TIMESTAMP '2023-12-01'
