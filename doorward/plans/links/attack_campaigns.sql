WITH RECURSIVE bursts AS (
    SELECT ip, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
           count(*) OVER (PARTITION BY ip) AS windows
    FROM $attributable_events
    WHERE action = 'login_fail'
    GROUP BY 1, 2
    HAVING count(*) > 5
), linked AS (
    SELECT a.ip, b.ip AS partner
    FROM bursts AS a JOIN bursts AS b ON a.window_start = b.window_start AND a.ip <> b.ip
    GROUP BY a.ip, b.ip, a.windows, b.windows
    HAVING count(*) >= 3 AND 5 * count(*) >= greatest(a.windows, b.windows)
), reachable AS (
    SELECT ip, ip AS origin FROM linked
    UNION
    SELECT partner, origin FROM reachable JOIN linked USING (ip)
)
SELECT ip, min(origin) AS campaign, count(DISTINCT origin) AS campaign_size, links
FROM reachable JOIN (SELECT ip, count(*) AS links FROM linked GROUP BY ip) USING (ip)
GROUP BY ip, links
