WITH intervals AS (
    SELECT ip, port,
           epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY ip, port ORDER BY event_time) AS gap
    FROM $attributable_events
    WHERE action = 'connect' AND port IS NOT NULL
    QUALIFY gap > 0
), medians AS (
    SELECT ip, port, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap_us FROM intervals GROUP BY ip, port
)
SELECT ip, port, count(*) AS gaps,
       count(*) FILTER (10 * abs(gap - median_gap_us) <= median_gap_us) AS regular_gaps,
       median_gap_us
FROM intervals JOIN medians USING (ip, port)
GROUP BY ip, port, median_gap_us
HAVING gaps >= 20 AND 5 * regular_gaps >= 4 * gaps
