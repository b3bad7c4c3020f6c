-- uses: old_and_new_rows
WITH counts AS (
    SELECT equipment_id, count(DISTINCT event_timestamp) AS n_failures
    FROM old_and_new_rows
    WHERE event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER w)::INTEGER AS place, equipment_id,
       (SELECT min(code) FROM equipment WHERE equipment.equipment_id = counts.equipment_id) AS code,
       n_failures,
       n_failures / sum(n_failures) OVER () AS failure_share,
       sum(n_failures) OVER w / sum(n_failures) OVER () AS cumulative_share
FROM counts
WINDOW w AS (ORDER BY n_failures DESC, equipment_id)
QUALIFY place <= 10
