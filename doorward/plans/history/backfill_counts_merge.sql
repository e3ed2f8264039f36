WITH stored AS (
    SELECT * FROM $stored_counts
    QUALIFY row_number() OVER (PARTITION BY window_start, window_end, action ORDER BY count DESC, id DESC) = 1
)
SELECT window_start, window_end, action,
       greatest(stored.count, replayed.count) AS count,
       if(stored.count IS NULL, window_end, stored.created_at) AS created_at,
       CASE WHEN stored.count IS NULL THEN 'inserted'
            WHEN replayed.count > stored.count THEN 'updated'
            ELSE 'kept' END AS outcome
FROM stored
FULL JOIN $replay_archive_counts AS replayed USING (window_start, window_end, action)
