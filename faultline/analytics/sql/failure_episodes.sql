-- uses: failures, finite_history
WITH marked AS (
    SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE, true) AS starts
    FROM failures
    WINDOW w AS (PARTITION BY equipment_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY equipment_id ORDER BY event_timestamp) AS episode_no
    FROM marked
)
SELECT equipment_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, episode_no,
       count(DISTINCT event_timestamp) AS n_failures, count(DISTINCT sensor_id) AS n_sensors,
       max(temperature) AS max_temperature
FROM numbered JOIN finite_history USING (equipment_id, event_timestamp)
GROUP BY ALL
