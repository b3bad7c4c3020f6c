-- uses: newest_machines
SELECT equipment_id, code, group_name, file_id,
       CASE WHEN equipment_id IN (SELECT equipment_id FROM equipment) THEN 'replaced' ELSE 'inserted' END AS action
FROM newest_machines
UNION ALL
SELECT equipment_id, code, group_name, NULL, 'kept' FROM equipment ANTI JOIN newest_machines USING (equipment_id)
