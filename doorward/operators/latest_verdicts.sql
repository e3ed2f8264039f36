-- Each address's last decided verdict.
SELECT ip, hostile FROM ip_verdicts
WHERE hostile IS NOT NULL AND reviewed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY reviewed_at DESC, hostile DESC) = 1
