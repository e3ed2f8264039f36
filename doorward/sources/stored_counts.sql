-- The event_counts table, with times in UTC whatever the connection's zone.
SELECT id,
       make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end,
       action, count::BIGINT AS count,
       make_timestamp(epoch_us(created_at)) AS created_at
FROM event_counts
