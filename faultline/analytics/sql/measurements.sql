-- uses: finite_history
SELECT equipment_id, sensor_id, event_timestamp,
       unnest(['temperature', 'vibration']) AS measure, unnest([temperature, vibration]) AS measured
FROM finite_history
WHERE event_timestamp IS NOT NULL
