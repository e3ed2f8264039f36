-- The alerts table after the valid staged rows are appended, apart from the ids.
SELECT window_start, window_end, ip, rule, count, severity, created_at FROM $stored_alerts
UNION ALL
SELECT make_timestamp(epoch_us(window_start)), make_timestamp(epoch_us(window_end)),
       ip, rule, count, severity,
       coalesce(make_timestamp(epoch_us(created_at)), TIMESTAMP '2025-03-31 06:00:00')
FROM staged_alerts
WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND TRY_CAST(count AS INTEGER) IS NOT NULL
  AND length(ip) <= 64 AND length(rule) <= 64 AND length(severity) <= 16
