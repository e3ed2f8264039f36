WITH quiet AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, ip, count(*) AS failures
    FROM $attributable_events
    WHERE action = 'login_fail'
      AND regexp_full_match(ip, '(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}')
      AND list_max(TRY_CAST(string_split(ip, '.') AS INTEGER[])) <= 255
    GROUP BY 1, 2
    HAVING count(*) <= 5
)
SELECT window_start, array_to_string(string_split(ip, '.')[1:3], '.') || '.0/24' AS subnet,
       count(*) AS ips, sum(failures)::BIGINT AS failures
FROM quiet
GROUP BY 1, 2
HAVING count(*) > 5
