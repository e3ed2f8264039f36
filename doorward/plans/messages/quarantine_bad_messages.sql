SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN event_time > received_at + INTERVAL 30 SECOND THEN 'future_time'
            WHEN ip IS NULL OR length(ip) > 64 THEN 'bad_ip'
            WHEN action IS NULL OR length(action) > 32 THEN 'bad_action' END AS reason,
       coalesce(octet_length(value), 0) AS value_bytes
FROM $decoded_log
WHERE reason IS NOT NULL
