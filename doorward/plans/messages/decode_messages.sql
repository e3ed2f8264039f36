SELECT msg_partition, msg_offset, ip, action, port, ts, event_time FROM $decoded_log
