-- uses: failures, memberships
SELECT group_name, next_failure IS NOT NULL AS ended,
       (epoch_us(coalesce(next_failure, TIMESTAMP '2024-01-01')) - epoch_us(event_timestamp)) / 3600e6 AS n_hours
FROM (
    SELECT *, lead(event_timestamp) OVER (PARTITION BY equipment_id ORDER BY event_timestamp) AS next_failure
    FROM failures
    WHERE event_timestamp < TIMESTAMP '2024-01-01'
) JOIN memberships USING (equipment_id)
