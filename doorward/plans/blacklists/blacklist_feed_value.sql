WITH listings AS (
    SELECT feed, ip,
           NOT EXISTS (FROM blacklist WHERE ip = listed.ip AND feed IS DISTINCT FROM listed.feed) AS is_exclusive,
           (SELECT count(*) FROM event_archive WHERE ip = listed.ip) AS sent
    FROM (SELECT DISTINCT feed, ip FROM blacklist) AS listed
)
SELECT feed, count(*) AS listed_ips, count(*) FILTER (is_exclusive) AS exclusive_ips,
       count(*) FILTER (sent > 0) AS active_ips, sum(sent)::BIGINT AS events,
       sum(if(is_exclusive, sent, 0))::BIGINT AS exclusive_events,
       count(*) FILTER (hostile) AS hostile_ips, count(*) FILTER (NOT hostile) AS harmless_ips
FROM listings LEFT JOIN $latest_verdicts USING (ip)
GROUP BY feed
