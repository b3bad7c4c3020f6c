-- uses: measurements, points
WITH holes AS (
    SELECT sensor_id, measure, event_timestamp FROM measurements GROUP BY ALL HAVING count(measured) = 0
)
SELECT h.*, p.event_timestamp AS previous_at, n.event_timestamp AS next_at,
       coalesce(
           p.measured + (n.measured - p.measured) * (epoch_us(h.event_timestamp) - epoch_us(previous_at))
               / (epoch_us(next_at) - epoch_us(previous_at)),
           p.measured,
           n.measured
       ) AS filled
FROM holes AS h
ASOF LEFT JOIN points AS p
    ON p.sensor_id = h.sensor_id AND p.measure = h.measure AND h.event_timestamp > p.event_timestamp
ASOF LEFT JOIN points AS n
    ON n.sensor_id = h.sensor_id AND n.measure = h.measure AND h.event_timestamp < n.event_timestamp
