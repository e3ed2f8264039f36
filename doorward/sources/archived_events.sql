-- The archive, with times in UTC whatever the connection's zone.
SELECT ip, action, port, ts, make_timestamp(epoch_us(event_time)) AS event_time
FROM event_archive
