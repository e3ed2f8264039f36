"""Link analysis that correlates IPs by scanned ports and attack timing."""
