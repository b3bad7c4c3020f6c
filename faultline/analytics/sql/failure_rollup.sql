-- uses: history
SELECT CASE grouping(group_name, equipment_id) WHEN 0 THEN 'equipment' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       group_name, equipment_id, coalesce(event_month, 'all') AS period,
       count(DISTINCT (equipment_id, event_timestamp)) AS n_failures, count(DISTINCT equipment_id) AS n_equipment
FROM (SELECT *, strftime(event_timestamp, '%Y-%m') AS event_month FROM history WHERE event_timestamp IS NOT NULL)
GROUP BY ROLLUP (group_name, equipment_id), ROLLUP (event_month)
HAVING count(*) > 0
