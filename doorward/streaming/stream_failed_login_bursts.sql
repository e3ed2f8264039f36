SELECT * FROM $live_alerts WHERE rule = 'failed_login_burst'
