SELECT rule AS kind, window_start, window_end, ip AS subject, count, severity FROM $live_alerts
UNION ALL
SELECT 'action_count', window_start, window_end, action, count, NULL FROM $stream_action_counts
