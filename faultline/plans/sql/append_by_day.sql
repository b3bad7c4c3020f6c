-- uses: old_and_new_rows
SELECT event_timestamp::DATE AS event_date,
       count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_added, count(*) AS n_after
FROM old_and_new_rows
GROUP BY ALL
