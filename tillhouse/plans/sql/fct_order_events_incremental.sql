-- uses: events_taken_by_run as event_log, event_fact_of_log
SELECT * EXCLUDE (run) FROM event_fact_of_log QUALIFY run = max(run) OVER (PARTITION BY event_id)
