WITH taken AS (
    SELECT time_bucket(INTERVAL 30 SECOND, event_time) + INTERVAL 30 SECOND AS window_end,
           max(event_time) OVER (
               ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS clock
    FROM $decoded_log
    WHERE event_time <= received_at + INTERVAL 30 SECOND
)
SELECT allowance_seconds,
       (SELECT count(*) FROM taken) AS events,
       count(window_end) AS dropped,
       count(DISTINCT window_end) AS windows_hit
FROM (SELECT unnest([0, 10, 30, 60, 300, 3600]) AS allowance_seconds)
LEFT JOIN taken ON window_end <= clock - to_seconds(allowance_seconds)
GROUP BY allowance_seconds
