-- uses: co_failing_equipment
WITH RECURSIVE links AS (
    SELECT unnest([equipment_a, equipment_b]) AS equipment_id, unnest([equipment_b, equipment_a]) AS other
    FROM co_failing_equipment
    WHERE n_close_a >= 3 AND n_close_b >= 3
), reachable AS (
    FROM links
    UNION
    SELECT r.equipment_id, l.other FROM reachable AS r JOIN links AS l ON l.equipment_id = r.other
)
SELECT equipment_id, min(other) AS cluster_id, count(*) AS n_equipment,
       (SELECT count(*) FROM links WHERE links.equipment_id = reachable.equipment_id) AS n_links
FROM reachable
GROUP BY equipment_id
