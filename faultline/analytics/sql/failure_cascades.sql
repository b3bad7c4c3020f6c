-- uses: failures, nearby_failures
WITH RECURSIVE parents AS (
    FROM nearby_failures
    WHERE seconds_later > 0
    QUALIFY row_number() OVER (PARTITION BY equipment_id, event_timestamp ORDER BY seconds_later, other) = 1
), traced AS (
    SELECT equipment_id, event_timestamp, NULL::BIGINT AS parent_equipment_id,
           equipment_id AS root_equipment_id, event_timestamp AS root_timestamp, 0::BIGINT AS depth
    FROM failures ANTI JOIN parents USING (equipment_id, event_timestamp)
    UNION ALL
    SELECT p.equipment_id, p.event_timestamp, p.other, t.root_equipment_id, t.root_timestamp, t.depth + 1
    FROM traced AS t JOIN parents AS p ON p.other = t.equipment_id AND p.other_timestamp = t.event_timestamp
)
SELECT * FROM traced
