WITH states AS (
    SELECT ip, effective_at, arg_max(op, update_id) = 'add' AS listed FROM $valid_updates GROUP BY ip, effective_at
), turns AS (
    SELECT * FROM states
    QUALIFY listed <> coalesce(
        lag(listed) OVER (PARTITION BY ip ORDER BY effective_at), ip IN (SELECT ip FROM blacklist)
    )
), listings AS (
    SELECT ip, effective_at AS listed_at,
           lag(effective_at) OVER (PARTITION BY ip ORDER BY effective_at) AS unlisted_since
    FROM turns
    QUALIFY listed
)
SELECT listings.ip, listed_at, unlisted_since, count(event_time) AS events,
       count(*) FILTER (action = 'login_ok') AS logins, min(event_time) AS first_seen,
       max(event_time) FILTER (action = 'login_ok') AS last_login_at
FROM listings
LEFT JOIN $archived_events AS event
    ON event.ip = listings.ip AND event_time < listed_at AND event_time >= coalesce(unlisted_since, '-infinity')
GROUP BY listings.ip, listed_at, unlisted_since
