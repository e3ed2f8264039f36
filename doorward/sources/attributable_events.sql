-- The archived events that say who sent them and when.
SELECT * FROM $archived_events WHERE ip IS NOT NULL AND event_time IS NOT NULL
