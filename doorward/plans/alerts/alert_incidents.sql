WITH distinct_alerts AS (
    SELECT window_start, window_end, ip, rule, max(count) AS count, max(severity_rank) AS severity_rank
    FROM $stored_alerts
    WHERE window_end > window_start
    GROUP BY window_start, window_end, ip, rule
), marked AS (
    SELECT *, coalesce(window_start - INTERVAL 5 MINUTE > max(window_end) OVER (
               PARTITION BY ip ORDER BY window_start, window_end, rule
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens
    FROM distinct_alerts
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY ip ORDER BY window_start) AS incident FROM marked
)
SELECT ip, min(window_start) AS incident_start, max(window_end) AS incident_end,
       count(*) AS alerts, count(DISTINCT rule) AS rules, max(count) AS peak_count,
       ['low', 'medium', 'high', 'critical'][max(severity_rank)] AS top_severity
FROM numbered
GROUP BY ip, incident
