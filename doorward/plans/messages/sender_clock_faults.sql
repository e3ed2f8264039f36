SELECT ip, count(*) AS messages,
       count(*) FILTER (event_time IS NULL) AS untimed,
       count(*) FILTER (event_time > received_at + INTERVAL 30 SECOND) AS ahead,
       count(*) FILTER (received_at >= time_bucket(INTERVAL 30 SECOND, event_time) + INTERVAL 60 SECOND) AS expired,
       min(epoch_us(received_at) - epoch_us(event_time)) AS min_delay_us,
       max(epoch_us(received_at) - epoch_us(event_time)) AS max_delay_us,
       (untimed + ahead + expired) / messages AS unseen_share
FROM $decoded_log
WHERE ip IS NOT NULL
GROUP BY ip
HAVING unseen_share > 0
