SELECT DISTINCT ip, action, port, event_time FROM $decoded_log WHERE event_time IS NOT NULL
