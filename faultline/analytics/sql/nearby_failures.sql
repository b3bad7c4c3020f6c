-- uses: failures, memberships
WITH placed AS (FROM failures JOIN memberships USING (equipment_id))
SELECT DISTINCT own.equipment_id, own.event_timestamp,
       others.equipment_id AS other, others.event_timestamp AS other_timestamp,
       (epoch_us(own.event_timestamp) - epoch_us(others.event_timestamp)) / 1e6 AS seconds_later
FROM placed AS own JOIN placed AS others USING (group_name)
WHERE own.equipment_id <> others.equipment_id AND abs(seconds_later) <= 120
