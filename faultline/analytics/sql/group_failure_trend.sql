-- uses: group_days
SELECT group_name, event_date,
       coalesce(sum(n) FILTER (failed_on = event_date), 0)::BIGINT AS n_failures,
       coalesce(sum(n) FILTER (event_date - failed_on BETWEEN 0 AND 6), 0)::BIGINT AS last_7_days,
       coalesce(sum(n) FILTER (event_date - failed_on BETWEEN 7 AND 13), 0)::BIGINT AS previous_7_days,
       last_7_days / nullif(previous_7_days, 0) AS growth
FROM (
    SELECT *, unnest(generate_series(DATE '2023-09-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS event_date
    FROM group_days
)
GROUP BY group_name, event_date
