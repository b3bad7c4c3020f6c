-- uses: finite_history
SELECT sensor_id, measure, count(measured) AS n_values, count(*) - count(measured) AS n_missing,
       min(measured) AS min_value, max(measured) AS max_value, avg(measured) AS mean_value,
       stddev_samp(measured) AS std_value, median(measured) AS median_value, quantile_cont(measured, 0.95) AS p95_value
FROM (
    SELECT sensor_id, unnest(['temperature', 'vibration']) AS measure, unnest([temperature, vibration]) AS measured
    FROM (SELECT DISTINCT sensor_id, event_timestamp, temperature, vibration FROM finite_history)
)
GROUP BY ALL
