SELECT ip, action, port, ts, event_time FROM $decoded_log
