-- uses: history, project_equipment_log
SELECT *, false AS inserted FROM history
UNION ALL
SELECT *, true FROM (FROM project_equipment_log EXCEPT FROM history)
