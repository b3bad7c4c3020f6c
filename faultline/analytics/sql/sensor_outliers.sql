-- uses: points
WITH centred AS (
    SELECT *, median(measured) OVER w AS median_value
    FROM points
    WINDOW w AS (PARTITION BY sensor_id, measure)
    QUALIFY count(*) OVER w >= 10
), scaled AS (
    SELECT *, median(abs(measured - median_value)) OVER (PARTITION BY sensor_id, measure) AS mad FROM centred
)
SELECT *, 0.6745 * (measured - median_value) / mad AS score FROM scaled WHERE mad > 0 AND abs(score) > 3.5
