-- uses: exported_pairs
WITH versions AS (
    SELECT *, row_number() OVER w AS version_no, lead(uploaded_at) OVER w AS next_at
    FROM (SELECT DISTINCT sensor_id, file_id, uploaded_at FROM exported_pairs)
    WINDOW w AS (PARTITION BY sensor_id ORDER BY uploaded_at, file_id)
), runs AS (
    SELECT *, version_no - row_number() OVER (PARTITION BY sensor_id, equipment_id ORDER BY version_no) AS run
    FROM exported_pairs JOIN versions USING (sensor_id, file_id, uploaded_at)
)
SELECT sensor_id, equipment_id, first(file_id ORDER BY version_no) AS file_id, min(uploaded_at) AS valid_from,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS valid_to, count(*) AS n_versions
FROM runs
GROUP BY sensor_id, equipment_id, run
