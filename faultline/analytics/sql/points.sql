-- uses: measurements
SELECT sensor_id, measure, event_timestamp, max(measured) AS measured
FROM measurements
WHERE measured IS NOT NULL
GROUP BY ALL
