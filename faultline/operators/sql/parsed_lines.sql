-- uses: field_texts
SELECT * REPLACE (
    CASE WHEN regexp_matches(event_timestamp, '^\d{4}-') AND event_timestamp NOT LIKE '0000%'
         THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') END AS event_timestamp,
    try_cast(sensor_id AS BIGINT) AS sensor_id,
    CASE WHEN regexp_full_match(temperature, '-?\d+[.\deE]\d+') THEN try_cast(temperature AS DOUBLE) END AS temperature,
    CASE WHEN regexp_full_match(vibration, '-?\d+[.\deE]\d+') THEN try_cast(vibration AS DOUBLE) END AS vibration
)
FROM field_texts
