-- uses: history, project_equipment_log
SELECT *, false AS is_new FROM history
UNION ALL BY NAME
SELECT *, true AS is_new FROM project_equipment_log
