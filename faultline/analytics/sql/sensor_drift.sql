-- uses: points
SELECT sensor_id, measure, count(*) AS n_points,
       CASE WHEN min(measured) < max(measured) THEN regr_slope(measured, n_days) ELSE 0 END AS slope_per_day,
       CASE WHEN min(measured) < max(measured) THEN corr(measured, n_days) ^ 2 END AS r_squared
FROM (
    SELECT *, (epoch_us(event_timestamp) - epoch_us(min(event_timestamp) OVER w)) / 86400e6 AS n_days
    FROM points
    WINDOW w AS (PARTITION BY sensor_id, measure)
)
GROUP BY ALL
HAVING count(*) >= 3
