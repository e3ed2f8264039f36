SELECT date_trunc('hour', received_at) AS hour_start, reason,
       count(*) AS messages, sum(value_bytes)::BIGINT AS value_bytes,
       first(msg_partition ORDER BY received_at, msg_partition, msg_offset) AS first_partition,
       first(msg_offset ORDER BY received_at, msg_partition, msg_offset) AS first_offset
FROM $quarantine_bad_messages JOIN $decoded_log USING (msg_partition, msg_offset)
GROUP BY 1, 2
