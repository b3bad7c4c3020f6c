-- uses: points
WITH runs AS (
    SELECT *,
           row_number() OVER w
               - row_number() OVER (PARTITION BY sensor_id, measure, measured ORDER BY event_timestamp) AS run,
           lead(event_timestamp) OVER w IS NULL AS is_last
    FROM points
    WINDOW w AS (PARTITION BY sensor_id, measure ORDER BY event_timestamp)
)
SELECT sensor_id, measure, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       measured AS stuck_value, count(*) AS n_points, bool_or(is_last) AS ongoing
FROM runs
GROUP BY sensor_id, measure, measured, run
HAVING count(*) >= 5
