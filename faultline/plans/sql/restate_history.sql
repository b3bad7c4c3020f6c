-- uses: history
WITH settled AS (
    SELECT *, true AS found FROM (SELECT DISTINCT * FROM equipment)
    QUALIFY count(*) OVER (PARTITION BY equipment_id) = 1
)
SELECT equipment_id,
       CASE WHEN found THEN s.code ELSE h.code END AS code,
       CASE WHEN found THEN s.group_name ELSE h.group_name END AS group_name,
       sensor_id, event_timestamp, temperature, vibration,
       found IS NOT NULL AND (s.code IS DISTINCT FROM h.code OR s.group_name IS DISTINCT FROM h.group_name) AS restated
FROM history AS h LEFT JOIN settled AS s USING (equipment_id)
