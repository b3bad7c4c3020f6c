-- uses: lines
WITH texts AS (
    SELECT *,
           translate(regexp_extract(line, '(?i)\d{4}[-/]\d\d?[-/]\d\d?[ T]\d\d?:\d\d?:\d\d?'), '/Tt', '-  ') AS clock,
           regexp_extract(line, '(?i)\btemperature[[:space:]]+([-+]?\d+(?:[.,]\d+)?(?:e[-+]?\d+)?)', 1) AS heat,
           regexp_extract(line, '(?i)\bvibration[[:space:]]+([-+]?\d+(?:[.,]\d+)?(?:e[-+]?\d+)?)', 1) AS shake
    FROM lines
)
SELECT file_name, uploaded_at, line_no,
       nullif(upper(regexp_extract(line, '(?i)\b(INFO|WARN|ERROR|FATAL)\b', 1)), '') AS level,
       CASE WHEN clock NOT LIKE '0000%' THEN try_strptime(clock, '%Y-%m-%d %H:%M:%S') END AS event_timestamp,
       try_cast(regexp_extract(line, '(?i)sensor\[(\d+)\]', 1) AS BIGINT) AS sensor_id,
       try_cast(replace(heat, ',', '.') AS DOUBLE) AS temperature,
       try_cast(replace(shake, ',', '.') AS DOUBLE) AS vibration
FROM texts
