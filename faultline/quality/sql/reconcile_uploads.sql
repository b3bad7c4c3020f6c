-- uses: line_fates
SELECT file_name, uploaded_at, count(*) AS n_lines,
       count(*) FILTER (reason = 'no_sensor') AS n_no_sensor,
       count(*) FILTER (reason = 'unmapped_sensor') AS n_unmapped,
       count(*) FILTER (reason = 'unknown_equipment') AS n_unknown_equipment,
       count(*) FILTER (reason IS NULL) AS n_kept,
       count(*) FILTER (
           reason IS NULL AND (event_timestamp IS NULL OR temperature IS NULL OR vibration IS NULL)
       ) AS n_incomplete,
       sum(n_rows)::BIGINT AS n_rows
FROM line_fates
GROUP BY ALL
