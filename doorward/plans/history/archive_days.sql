-- What a history divided by day holds, apart from the number of its files.
SELECT coalesce(event_time::DATE::VARCHAR, 'unknown') AS event_date,
       count(*) AS row_count, min(event_time) AS first_time, max(event_time) AS last_time
FROM $archived_events
GROUP BY 1
