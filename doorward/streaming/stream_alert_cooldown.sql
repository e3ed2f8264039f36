WITH RECURSIVE raised AS MATERIALIZED $live_alerts, notified AS (
    SELECT ip, rule, min(window_start) AS notified_at FROM raised GROUP BY ip, rule
    UNION ALL
    SELECT ip, rule, min(window_start)
    FROM notified JOIN raised USING (ip, rule)
    WHERE window_start >= notified_at + INTERVAL 10 MINUTE
    GROUP BY ip, rule
)
SELECT ip, rule, notified_at AS window_start,
       arg_min(count, raised.window_start) AS count,
       arg_min(severity, raised.window_start) AS severity,
       count(*) - 1 AS suppressed
FROM notified JOIN raised USING (ip, rule)
WHERE raised.window_start >= notified_at AND raised.window_start < notified_at + INTERVAL 10 MINUTE
GROUP BY ip, rule, notified_at
