WITH offenders AS (
    SELECT window_start::DATE AS day, ip,
           count(DISTINCT (window_start, window_end, rule)) AS alerts,
           count(DISTINCT rule) AS rules,
           ['low', 'medium', 'high', 'critical'][max(severity_rank)] AS top_severity
    FROM $stored_alerts
    GROUP BY 1, 2
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY alerts DESC, ip)::INTEGER AS position,
       ip, alerts, rules, top_severity
FROM offenders
QUALIFY position <= 20
