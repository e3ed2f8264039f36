SELECT window_start, window_end, ip, rule,
       first(severity ORDER BY created_at, count, id) AS first_severity,
       min(created_at) AS first_at,
       first(severity ORDER BY severity_rank DESC) AS top_severity,
       first(created_at ORDER BY severity_rank DESC, created_at) AS escalated_at,
       max(count) AS final_count
FROM $stored_alerts
WHERE created_at IS NOT NULL AND severity_rank IS NOT NULL
GROUP BY window_start, window_end, ip, rule
HAVING max(severity_rank) > first(severity_rank ORDER BY created_at, count, id)
