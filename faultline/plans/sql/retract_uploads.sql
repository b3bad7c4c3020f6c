-- uses: history, enrich_readings, resent_uploads
WITH stored AS (
    SELECT event_timestamp, false AS retracted FROM history
    UNION ALL BY NAME
    SELECT event_timestamp, file_name, uploaded_at, verdict = 'duplicate' AS retracted
    FROM enrich_readings JOIN resent_uploads USING (file_name, uploaded_at)
)
SELECT event_timestamp::DATE AS event_date, count(*) AS n_before, count(*) FILTER (retracted) AS n_removed,
       count(*) FILTER (NOT retracted) AS n_after,
       count(DISTINCT (file_name, uploaded_at)) FILTER (retracted) AS n_uploads
FROM stored
GROUP BY ALL
