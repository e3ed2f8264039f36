WITH inserted AS (
    SELECT *, severity_rank AS severity_order FROM $stored_alerts
    WHERE created_at BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
    QUALIFY row_number() OVER (PARTITION BY window_start, window_end, ip, rule ORDER BY count DESC, id DESC) = 1
), started AS (
    SELECT * FROM $compact_alert_changelog
    WHERE window_start BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
), counted AS (
    SELECT window_start, action, max(count) AS count FROM $stored_counts
    WHERE window_start BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31'
    GROUP BY window_start, window_end, action
)
SELECT * FROM $panel_rows
