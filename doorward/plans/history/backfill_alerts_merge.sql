SELECT window_start, window_end, ip, rule,
       greatest(stored.count, replayed.count) AS count,
       if(stored.count IS NULL OR replayed.count > stored.count, replayed.severity, stored.severity) AS severity,
       if(stored.count IS NULL, window_end, stored.created_at) AS created_at,
       CASE WHEN stored.count IS NULL THEN 'inserted'
            WHEN replayed.count > stored.count THEN 'updated'
            ELSE 'kept' END AS outcome
FROM $compact_alert_changelog AS stored
FULL JOIN $replay_archive_alerts AS replayed USING (window_start, window_end, ip, rule)
