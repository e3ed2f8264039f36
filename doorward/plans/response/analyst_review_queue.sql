WITH raised AS (
    SELECT ip, window_start, max(severity_rank) AS severity_rank,
           epoch(TIMESTAMP '2025-03-31' - window_start) / (3 * 86400) AS half_lives
    FROM $stored_alerts
    WHERE window_start < TIMESTAMP '2025-03-31'
    GROUP BY window_start, window_end, ip, rule
)
SELECT ip, count(*) AS alerts, max(window_start) AS last_alert_at,
       ['low', 'medium', 'high', 'critical'][max(severity_rank)] AS top_severity,
       sum([1, 2, 4, 8][coalesce(severity_rank, 1)] * pow(0.5, half_lives)) AS urgency
FROM raised
WHERE ip NOT IN (SELECT ip FROM blacklist UNION SELECT ip FROM $latest_verdicts)
GROUP BY ip
