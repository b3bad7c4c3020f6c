-- uses: parsed_lines
WITH compared AS (
    SELECT file_name, uploaded_at, line_no,
           unnest(['temperature', 'vibration']) AS measure,
           unnest([temperature, vibration]) AS parsed,
           try_cast(replace(unnest([
               regexp_extract(line, '\btemperature[[:space:]]+([-+]?\d+(?:[.,]\d+)?(?:[eE][-+]?\d+)?)', 1),
               regexp_extract(line, '\bvibration[[:space:]]+([-+]?\d+(?:[.,]\d+)?(?:[eE][-+]?\d+)?)', 1)
           ]), ',', '.') AS DOUBLE) AS written
    FROM parsed_lines
)
SELECT *, CASE WHEN parsed IS NULL THEN 'lost' ELSE 'wrong' END AS kind
FROM compared
WHERE written IS NOT NULL AND parsed IS DISTINCT FROM written
