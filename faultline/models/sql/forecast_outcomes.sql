-- uses: group_days
SELECT group_name, DATE '2023-12-18' + days_ahead AS event_date,
       coalesce(max(n) FILTER (failed_on = DATE '2023-12-18' + days_ahead), 0) AS actual,
       coalesce(max(n) FILTER (failed_on = DATE '2023-12-11' + days_ahead % 7), 0) AS naive
FROM (SELECT *, unnest(range(14))::INTEGER AS days_ahead FROM group_days)
GROUP BY group_name, days_ahead
HAVING min(failed_on) < DATE '2023-12-18'
