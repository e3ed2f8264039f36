WITH deliveries AS (
    SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(epoch_us(received_at))) AS delivery,
           make_timestamp(epoch_us(max(received_at))) AS created_at
    FROM topic_messages
    GROUP BY delivery
), refreshes AS (
    SELECT delivery AS range_start, delivery + INTERVAL 1 HOUR AS refresh_at FROM deliveries
), stored AS (
    SELECT * FROM $delivered_totals JOIN deliveries USING (delivery) JOIN refreshes ON delivery <= range_start
), inserted AS (
    SELECT *, subject AS ip, kind AS rule FROM stored
    WHERE kind <> 'action_count' AND created_at BETWEEN range_start AND refresh_at
), started AS (
    SELECT * FROM stored WHERE kind <> 'action_count' AND window_start BETWEEN range_start AND refresh_at
), counted AS (
    SELECT *, subject AS action FROM stored
    WHERE kind = 'action_count' AND window_start BETWEEN range_start AND refresh_at
), panels AS (
    SELECT refresh_at, 'total_alerts' AS panel, count(ip) AS value,
           CASE WHEN value >= 50 THEN 'red' WHEN value >= 10 THEN 'yellow' ELSE 'green' END AS status
    FROM refreshes LEFT JOIN inserted USING (refresh_at) GROUP BY refresh_at
    UNION ALL BY NAME
    SELECT refresh_at, 'critical_alerts' AS panel, 0::BIGINT AS value, 'green' AS status FROM refreshes
    UNION ALL BY NAME
    SELECT refresh_at, 'total_events' AS panel, sum(count)::BIGINT AS value
    FROM refreshes LEFT JOIN counted USING (refresh_at) GROUP BY refresh_at
    UNION ALL BY NAME
    SELECT refresh_at, 'unique_ips' AS panel, count(DISTINCT ip) AS value,
           CASE WHEN value >= 20 THEN 'red' WHEN value >= 5 THEN 'yellow' ELSE 'green' END AS status
    FROM refreshes LEFT JOIN inserted USING (refresh_at) GROUP BY refresh_at
    UNION ALL BY NAME
    SELECT refresh_at, 'alerts_over_time' AS panel, window_start AS time, severity, count(*) AS value
    FROM started GROUP BY ALL
    UNION ALL BY NAME
    SELECT refresh_at, 'alert_legend' AS panel, severity, count(*) AS value FROM started GROUP BY ALL
    UNION ALL BY NAME
    SELECT refresh_at, 'alerts_by_severity' AS panel, severity, count(*) AS value FROM inserted GROUP BY ALL
    UNION ALL BY NAME
    SELECT refresh_at, 'events_over_time' AS panel, window_start AS time, action, sum(count)::BIGINT AS value
    FROM counted GROUP BY ALL
    UNION ALL BY NAME
    SELECT refresh_at, 'event_volume_by_action' AS panel, action, sum(count)::BIGINT AS value
    FROM counted GROUP BY ALL
    UNION ALL BY NAME
    SELECT refresh_at, 'top_ips' AS panel, ip, rule, count(*) AS value, max(severity) AS severity,
           if(count(*) >= 20, 'red', 'green') AS status
    FROM inserted GROUP BY refresh_at, ip, rule
    QUALIFY row_number() OVER (PARTITION BY refresh_at ORDER BY count(*) DESC, ip, rule) <= 20
    UNION ALL BY NAME
    SELECT refresh_at, 'recent_alerts' AS panel, created_at AS time, ip, rule, severity, count AS value
    FROM inserted
    QUALIFY row_number() OVER (PARTITION BY refresh_at ORDER BY created_at DESC, ip, rule, count, severity) <= 50
)
SELECT refresh_at, panel, time, ip, rule, severity, action, value, status FROM panels
