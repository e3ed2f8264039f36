WITH marked AS (
    SELECT *, row_number() OVER (
               PARTITION BY window_start, window_end, action ORDER BY count DESC
           ) = 1 AS is_final
    FROM $stored_counts
)
SELECT window_start::DATE AS day, action,
       count(*) AS stored_rows,
       count(*) FILTER (is_final) AS counters,
       sum(count)::BIGINT AS stored_sum,
       sum(count) FILTER (is_final)::BIGINT AS true_sum,
       stored_sum - true_sum AS overcount
FROM marked
GROUP BY 1, 2
