WITH alerted_days AS (
    SELECT DISTINCT rule, ip, window_start::DATE AS day FROM $stored_alerts WHERE window_start < TIMESTAMP '2025-03-31'
), pauses AS (
    SELECT rule, lead(day) OVER (PARTITION BY rule, ip ORDER BY day) AS next_day,
           coalesce(next_day, DATE '2025-03-30') - day AS length
    FROM alerted_days
), steps AS (
    SELECT rule, days, count(*) AS watched, count(next_day) FILTER (length = days) AS returned
    FROM (SELECT DISTINCT rule, length AS days FROM pauses WHERE length > 0) JOIN pauses USING (rule)
    WHERE length >= days
    GROUP BY rule, days
)
SELECT *, product(1 - returned / watched) OVER (PARTITION BY rule ORDER BY days) AS still_quiet FROM steps
