-- uses: failures
SELECT equipment_id,
       count(*) FILTER (event_timestamp < TIMESTAMP '2023-12-25') AS n_past_failures,
       bool_or(event_timestamp >= TIMESTAMP '2023-12-25' AND event_timestamp < TIMESTAMP '2024-01-01') AS failed
FROM failures
GROUP BY ALL
HAVING n_past_failures > 0
