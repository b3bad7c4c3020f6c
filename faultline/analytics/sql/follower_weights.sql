-- uses: nearby_failures
SELECT equipment_id AS follower, other AS leader, count(DISTINCT event_timestamp) AS weight
FROM nearby_failures
WHERE seconds_later > 0
GROUP BY ALL
