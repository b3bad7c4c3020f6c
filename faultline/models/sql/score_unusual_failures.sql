-- uses: signatures
WITH normal AS (
    SELECT equipment_id, count(*) AS n, avg(temperature) AS mean_t, avg(vibration) AS mean_v,
           var_samp(temperature) AS var_t, var_samp(vibration) AS var_v, covar_samp(temperature, vibration) AS cov,
           min(temperature) < max(temperature) AND min(vibration) < max(vibration)
               AND abs(corr(temperature, vibration)) <= 0.999 AS varied
    FROM signatures
    WHERE event_timestamp < TIMESTAMP '2023-12-01'
    GROUP BY ALL
)
SELECT equipment_id, event_timestamp, temperature, vibration, coalesce(n, 0) AS n_trained,
       CASE WHEN n >= 10 AND varied THEN (
           var_v * (temperature - mean_t) ^ 2 + var_t * (vibration - mean_v) ^ 2
           - 2 * cov * (temperature - mean_t) * (vibration - mean_v)
       ) / (var_t * var_v - cov ^ 2) END AS score
FROM signatures LEFT JOIN normal USING (equipment_id)
WHERE event_timestamp >= TIMESTAMP '2023-12-01'
