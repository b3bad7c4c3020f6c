-- uses: field_texts
SELECT event_timestamp, sensor_id, temperature, vibration FROM field_texts
