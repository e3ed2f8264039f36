WITH RECURSIVE bursts AS MATERIALIZED (
    SELECT ip, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start
    FROM $attributable_events
    WHERE action = 'login_fail'
    GROUP BY 1, 2
    HAVING count(*) > 5
), bans AS (
    SELECT ip, min(window_start) + INTERVAL 30 SECOND AS ban_start FROM bursts GROUP BY ip
    UNION ALL
    SELECT ip, min(window_start) + INTERVAL 30 SECOND
    FROM bans JOIN bursts USING (ip)
    WHERE window_start >= ban_start + INTERVAL 10 MINUTE
    GROUP BY ip
), periods AS (
    SELECT *, ban_start + INTERVAL 10 MINUTE AS ban_end FROM bans
)
SELECT periods.ip, ban_start, ban_end,
       (SELECT count(*) FROM bursts
        WHERE bursts.ip = periods.ip AND window_start >= ban_start AND window_start < ban_end) AS alerts_avoided,
       count(event_time) AS events_blocked,
       count(*) FILTER (action = 'login_fail') AS failures_blocked,
       count(*) FILTER (action = 'login_ok') AS logins_blocked
FROM periods
LEFT JOIN $attributable_events AS event ON event.ip = periods.ip AND event_time >= ban_start AND event_time < ban_end
GROUP BY periods.ip, ban_start, ban_end
