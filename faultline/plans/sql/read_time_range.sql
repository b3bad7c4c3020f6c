-- uses: history
SELECT *, event_timestamp::DATE AS event_date
FROM history
WHERE event_timestamp >= TIMESTAMP '2023-11-10 06:00:00' AND event_timestamp < TIMESTAMP '2023-11-17 18:00:00'
