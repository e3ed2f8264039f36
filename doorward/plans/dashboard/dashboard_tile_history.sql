WITH candidates AS (
    SELECT ip, severity, created_at,
           unnest(generate_series(
               time_bucket(INTERVAL 30 SECOND, created_at), created_at + INTERVAL 1 HOUR, INTERVAL 30 SECOND
           )) AS refresh_at
    FROM $stored_alerts
)
SELECT refresh_at,
       count(*) AS total_alerts,
       count(*) FILTER (severity = 'critical') AS critical,
       count(DISTINCT ip) AS unique_ips
FROM candidates
WHERE refresh_at >= created_at
GROUP BY refresh_at
