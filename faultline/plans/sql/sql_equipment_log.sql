-- uses: project_equipment_log
SELECT * FROM project_equipment_log
