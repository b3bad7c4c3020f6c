-- uses: history
SELECT group_name, event_timestamp::DATE AS failed_on, count(DISTINCT (equipment_id, event_timestamp)) AS n
FROM history
WHERE group_name IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
