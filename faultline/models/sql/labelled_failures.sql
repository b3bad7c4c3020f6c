-- uses: failures
SELECT f.equipment_id, event_timestamp, arg_max(cause, label_id) FILTER (cause IS NOT NULL) AS labelled_cause
FROM failures AS f
LEFT JOIN failure_labels AS l ON l.equipment_id = f.equipment_id AND epoch_us(failed_at) = epoch_us(event_timestamp)
GROUP BY ALL
