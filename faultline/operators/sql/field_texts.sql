-- uses: lines
SELECT *,
       regexp_extract(line, '\d{1,4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AS event_timestamp,
       regexp_extract(line, 'sensor\[(\d+)\]', 1) AS sensor_id,
       regexp_extract(line, 'temperature[[:space:]](-?\d+.\d+)', 1) AS temperature,
       regexp_extract(line, 'vibration[[:space:]](-?\d+.\d+)', 1) AS vibration
FROM lines
