-- uses: raw_event_log as event_log, event_fact_of_log
SELECT * EXCLUDE (run) FROM event_fact_of_log
