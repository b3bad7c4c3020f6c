-- uses: measurements
WITH marked AS (
    SELECT *, strength = max(strength) OVER (PARTITION BY equipment_id, event_timestamp, measure) AS peaks
    FROM (SELECT *, if(measure = 'vibration', abs(measured), measured) AS strength FROM measurements)
    WHERE measured IS NOT NULL
), counts AS (
    SELECT equipment_id, measure, sensor_id,
           count(DISTINCT event_timestamp) FILTER (peaks) AS n_peaks, count(DISTINCT event_timestamp) AS n_failures
    FROM marked
    GROUP BY ALL
)
SELECT equipment_id, measure,
       (row_number() OVER (PARTITION BY equipment_id, measure ORDER BY n_peaks DESC, sensor_id))::INTEGER AS place,
       sensor_id, n_peaks, n_failures
FROM counts
WHERE n_peaks > 0
QUALIFY place <= 3
