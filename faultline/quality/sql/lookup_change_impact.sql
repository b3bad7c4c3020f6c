-- uses: parsed_lines, join_equipment_sensors, merge_sensor_map, merge_equipment
WITH entries AS (
    SELECT *, false AS is_new FROM join_equipment_sensors
    UNION ALL
    SELECT equipment_id, code, group_name, sensor_id, true
    FROM merge_sensor_map JOIN merge_equipment USING (equipment_id)
), sensors AS (
    SELECT sensor_id,
           list_sort(list((equipment_id, code, group_name)) FILTER (NOT is_new)) AS old_entries,
           list_sort(list((equipment_id, code, group_name)) FILTER (is_new)) AS new_entries,
           list_sort(list(DISTINCT equipment_id) FILTER (NOT is_new)) AS old_machines,
           list_sort(list(DISTINCT equipment_id) FILTER (is_new)) AS new_machines
    FROM entries
    GROUP BY ALL
)
SELECT sensor_id,
       CASE WHEN old_entries IS NULL THEN 'gained' WHEN new_entries IS NULL THEN 'lost'
            WHEN old_machines <> new_machines THEN 'moved' ELSE 'relabelled' END AS effect,
       count(*) AS n_lines,
       coalesce(sum(len(old_entries)), 0)::BIGINT AS n_rows_before,
       coalesce(sum(len(new_entries)), 0)::BIGINT AS n_rows_after
FROM parsed_lines JOIN sensors USING (sensor_id)
WHERE old_entries IS DISTINCT FROM new_entries
GROUP BY ALL
