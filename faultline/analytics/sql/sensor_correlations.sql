-- uses: measurements
WITH channels AS (
    SELECT equipment_id, event_timestamp, sensor_id, measure, max(measured) AS measured
    FROM measurements
    WHERE measured IS NOT NULL
    GROUP BY ALL
)
SELECT equipment_id, a.sensor_id AS sensor_a, a.measure AS measure_a, b.sensor_id AS sensor_b, b.measure AS measure_b,
       count(*) AS n_shared,
       CASE WHEN min(a.measured) < max(a.measured) AND min(b.measured) < max(b.measured)
            THEN corr(a.measured, b.measured) END AS correlation
FROM channels AS a JOIN channels AS b USING (equipment_id, event_timestamp)
WHERE (a.sensor_id, a.measure) < (b.sensor_id, b.measure)
GROUP BY ALL
HAVING count(*) >= 10
