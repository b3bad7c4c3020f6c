-- uses: history
SELECT * REPLACE (
    CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    CASE WHEN isfinite(vibration) THEN vibration END AS vibration
)
FROM history
