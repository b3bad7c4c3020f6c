-- uses: failures, memberships
SELECT *, rank() OVER (ORDER BY mean_failures) AS place
FROM (
    SELECT group_name, count(DISTINCT equipment_id) AS n_equipment,
           count(*) FILTER (event_timestamp IS NULL) AS n_never_failed,
           count(event_timestamp) AS n_failures, n_failures / n_equipment AS mean_failures
    FROM memberships LEFT JOIN failures USING (equipment_id)
    GROUP BY group_name
)
