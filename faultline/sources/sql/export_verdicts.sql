-- uses: valid_sensor_maps, valid_equipment_exports
SELECT file_id,
       CASE WHEN ends_with(file_name, '.csv') THEN 'sensor_map'
            WHEN ends_with(file_name, '.json') THEN 'equipment'
            ELSE 'other' END AS kind,
       n_records IS NOT NULL AS valid,
       n_records
FROM lookup_files
LEFT JOIN (
    SELECT file_id, len(sensors) AS n_records FROM valid_sensor_maps
    UNION ALL
    SELECT file_id, len(objects) FROM valid_equipment_exports
) USING (file_id)
