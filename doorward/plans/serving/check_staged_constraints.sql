WITH staged AS (
    SELECT 'alerts' AS table_name, * FROM staged_alerts
    UNION ALL BY NAME
    SELECT 'event_counts' AS table_name, * FROM staged_counts
)
SELECT table_name,
       make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end,
       ip, rule, action, count, severity,
       concat_ws(',',
           CASE WHEN window_start IS NULL THEN 'window_start:null' END,
           CASE WHEN window_end IS NULL THEN 'window_end:null' END,
           CASE WHEN table_name <> 'alerts' THEN NULL
                WHEN ip IS NULL THEN 'ip:null' WHEN length(ip) > 64 THEN 'ip:too_long' END,
           CASE WHEN table_name <> 'alerts' THEN NULL
                WHEN rule IS NULL THEN 'rule:null' WHEN length(rule) > 64 THEN 'rule:too_long' END,
           CASE WHEN table_name = 'alerts' THEN NULL
                WHEN action IS NULL THEN 'action:null' WHEN length(action) > 32 THEN 'action:too_long' END,
           CASE WHEN count IS NULL THEN 'count:null'
                WHEN TRY_CAST(count AS INTEGER) IS NULL THEN 'count:out_of_range' END,
           CASE WHEN table_name <> 'alerts' THEN NULL
                WHEN severity IS NULL THEN 'severity:null'
                WHEN length(severity) > 16 THEN 'severity:too_long' END
       ) AS violations
FROM staged
