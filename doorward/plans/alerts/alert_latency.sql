WITH latencies AS (
    SELECT window_start::DATE AS day, rule,
           (epoch_us(min(created_at)) - epoch_us(window_start)) / 1e6 AS latency
    FROM $stored_alerts
    WHERE created_at IS NOT NULL
    GROUP BY window_start, window_end, ip, rule
)
SELECT day, rule, count(*) AS alerts,
       list(latency ORDER BY latency)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(latency) AS max_seconds
FROM latencies
GROUP BY day, rule
