-- uses: current_event_log
SELECT * EXCLUDE (run) RENAME (id AS event_id, created_at AS event_timestamp) FROM current_event_log
