WITH outages AS (
    SELECT lag(window_start) OVER (ORDER BY window_start) + INTERVAL 30 SECOND AS outage_start,
           window_start AS outage_end
    FROM $live_totals
    QUALIFY outage_end > outage_start
)
SELECT outage_start, outage_end, count(event_time) AS archived_events
FROM outages LEFT JOIN $archived_events ON event_time >= outage_start AND event_time < outage_end
GROUP BY outage_start, outage_end
