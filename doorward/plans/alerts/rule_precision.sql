WITH offenders AS (
    SELECT ip, rule, count(*) AS alerts, unnest([1, 2, 5, 10, 20]) AS min_alerts
    FROM $compact_alert_changelog
    GROUP BY ip, rule
)
SELECT rule, min_alerts, count(*) AS ips, count(hostile) AS reviewed_ips,
       count(*) FILTER (hostile) AS hostile_ips,
       hostile_ips / nullif(reviewed_ips, 0) AS "precision",
       hostile_ips / (SELECT nullif(count(*), 0) FROM $latest_verdicts WHERE hostile) AS recall
FROM offenders LEFT JOIN $latest_verdicts USING (ip)
WHERE alerts >= min_alerts
GROUP BY rule, min_alerts
