WITH inserted AS (
    SELECT *, severity AS severity_order FROM $stored_alerts
    WHERE created_at BETWEEN TIMESTAMP '2025-03-30 23:00:00' AND TIMESTAMP '2025-03-31'
), started AS (
    SELECT * FROM $stored_alerts
    WHERE window_start BETWEEN TIMESTAMP '2025-03-30 23:00:00' AND TIMESTAMP '2025-03-31'
), counted AS (
    SELECT * FROM $stored_counts
    WHERE window_start BETWEEN TIMESTAMP '2025-03-30 23:00:00' AND TIMESTAMP '2025-03-31'
)
SELECT * FROM $panel_rows
