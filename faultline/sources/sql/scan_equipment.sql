-- uses: exported_machines
SELECT file_id, equipment_id, code, group_name,
       coalesce(array_to_string(
           [name FOR name IN list_sort(json_keys(item)) IF name NOT IN ('equipment_id', 'code', 'group_name')], ','
       ), '') AS further_attributes
FROM exported_machines
