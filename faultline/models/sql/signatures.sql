-- uses: finite_history
SELECT equipment_id, event_timestamp,
       median(DISTINCT temperature) AS temperature, median(DISTINCT vibration) AS vibration
FROM finite_history AS h
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
HAVING count(h.temperature) > 0 AND count(h.vibration) > 0
