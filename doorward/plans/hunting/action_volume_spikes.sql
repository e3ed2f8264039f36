WITH slots AS (
    SELECT action, time_bucket(INTERVAL 15 MINUTE, event_time) AS slot_start, count(*) AS events
    FROM $archived_events
    WHERE action IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2
), baselines AS (
    SELECT *, slot_start - to_minutes(15 * unnest(generate_series(1, 96))) AS earlier FROM slots
)
SELECT own.action, own.slot_start, own.events,
       avg(coalesce(other.events, 0)) AS baseline_mean,
       stddev_pop(coalesce(other.events, 0)) AS baseline_sd,
       (own.events - baseline_mean) / greatest(baseline_sd, 1) AS score
FROM baselines AS own
LEFT JOIN slots AS other ON other.action = own.action AND other.slot_start = own.earlier
GROUP BY 1, 2, 3
