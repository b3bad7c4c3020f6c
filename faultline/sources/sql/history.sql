SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp) FROM equipment_log_history
