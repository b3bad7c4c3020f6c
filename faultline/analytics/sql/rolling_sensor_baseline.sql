-- uses: points
SELECT *, count(*) OVER w AS n_baseline, avg(measured) OVER w AS baseline_mean, max(measured) OVER w AS baseline_max
FROM points
WINDOW w AS (PARTITION BY sensor_id, measure ORDER BY event_timestamp
             RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
