-- uses: parsed_lines
WITH lags AS (
    SELECT *, event_timestamp::DATE AS event_date,
           date_diff('second', event_timestamp, date_trunc('second', uploaded_at)) AS lag
    FROM parsed_lines
    WHERE sensor_id IS NOT NULL AND event_timestamp IS NOT NULL
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY event_date ORDER BY lag) AS covered FROM lags
)
SELECT event_date, count(*) AS n_lines, count(DISTINCT (file_name, uploaded_at)) AS n_uploads,
       count(*) FILTER (uploaded_at::DATE > event_date) AS n_late,
       min(lag) FILTER (covered >= 0.5) AS median_lag, min(lag) FILTER (covered >= 0.95) AS p95_lag,
       max(uploaded_at) AS last_uploaded_at
FROM ranked
GROUP BY ALL
