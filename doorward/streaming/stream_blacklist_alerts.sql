SELECT * FROM $live_alerts WHERE rule = 'blacklisted_ip'
