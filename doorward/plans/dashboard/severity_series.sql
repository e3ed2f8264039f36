SELECT time,
       sum(alert_count) FILTER (severity = 'critical')::BIGINT AS critical,
       sum(alert_count) FILTER (severity = 'high')::BIGINT AS high,
       sum(alert_count) FILTER (severity = 'medium')::BIGINT AS medium,
       sum(alert_count) FILTER (severity = 'low')::BIGINT AS low,
       sum(alert_count) FILTER (severity NOT IN ('critical', 'high', 'medium', 'low'))::BIGINT AS other
FROM $alerts_over_time
GROUP BY time
