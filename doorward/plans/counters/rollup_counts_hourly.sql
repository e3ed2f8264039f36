SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start, action,
       sum(count)::BIGINT AS total, count(*) AS windows, max(count) AS peak_count,
       first(window_start ORDER BY count DESC, window_start) AS peak_start
FROM $live_totals
GROUP BY 1, 2
