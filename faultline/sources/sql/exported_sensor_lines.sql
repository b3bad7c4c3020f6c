-- uses: valid_sensor_maps
SELECT file_id, uploaded_at,
       try_cast(unnest(machines) AS BIGINT) AS equipment_id,
       try_cast(unnest(sensors) AS BIGINT) AS sensor_id
FROM valid_sensor_maps
