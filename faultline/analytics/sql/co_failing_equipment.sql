-- uses: failures, nearby_failures
WITH pairs AS (
    SELECT equipment_id AS equipment_a, other AS equipment_b,
           count(DISTINCT event_timestamp) AS n_close_a, count(DISTINCT other_timestamp) AS n_close_b
    FROM nearby_failures
    WHERE equipment_id < other AND abs(seconds_later) <= 60
    GROUP BY ALL
), totals AS (
    SELECT equipment_id, count(*) AS n FROM failures GROUP BY ALL
)
SELECT pairs.*, (n_close_a + n_close_b) / (a.n + b.n) AS strength
FROM pairs JOIN totals AS a ON a.equipment_id = equipment_a JOIN totals AS b ON b.equipment_id = equipment_b
