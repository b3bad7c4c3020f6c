-- uses: failures
SELECT equipment_id, count(*) AS n_failures,
       min(event_timestamp) AS first_failure, max(event_timestamp) AS last_failure,
       avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap) AS max_gap
FROM (
    SELECT *, (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w)) / 1e6 AS gap
    FROM failures
    WINDOW w AS (PARTITION BY equipment_id ORDER BY event_timestamp)
)
GROUP BY ALL
