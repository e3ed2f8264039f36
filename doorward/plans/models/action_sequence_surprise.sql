WITH steps AS (
    SELECT ip, action, lag(action) OVER (PARTITION BY ip ORDER BY event_time, action) AS previous
    FROM $attributable_events
    WHERE action IN ('login_ok', 'login_fail', 'connect', 'port_scan')
    QUALIFY previous IS NOT NULL
), judged AS (
    SELECT ip, (count(*) OVER (PARTITION BY previous, action) + 1)
               / (count(*) OVER (PARTITION BY previous) + 4) AS probability
    FROM steps
)
SELECT ip, count(*) AS transitions, avg(-ln(probability)) AS surprise FROM judged GROUP BY ip
