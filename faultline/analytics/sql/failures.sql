-- uses: history
SELECT DISTINCT equipment_id, event_timestamp FROM history WHERE event_timestamp IS NOT NULL
