-- The alerts table, with times in UTC whatever the connection's zone.
SELECT id,
       make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end,
       ip, rule, count::BIGINT AS count, severity,
       make_timestamp(epoch_us(created_at)) AS created_at,
       list_position(['low', 'medium', 'high', 'critical'], severity) AS severity_rank
FROM alerts
