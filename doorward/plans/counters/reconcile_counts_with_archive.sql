WITH recount AS (
    SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start, action, count(*) AS archived
    FROM $archived_events
    WHERE event_time IS NOT NULL AND action IS NOT NULL
    GROUP BY 1, 2
)
SELECT window_start::DATE AS day, action,
       count(*) FILTER (count = archived) AS windows_equal,
       count(*) FILTER (count <> archived) AS windows_different,
       count(*) FILTER (archived IS NULL) AS only_stored,
       count(*) FILTER (count IS NULL) AS only_archived,
       coalesce(sum(count), 0)::BIGINT AS stored_total,
       coalesce(sum(archived), 0)::BIGINT AS archived_total
FROM $live_totals FULL JOIN recount USING (window_start, action)
GROUP BY 1, 2
