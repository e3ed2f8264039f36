WITH holders AS (
    SELECT text AS ip, first(cidr ORDER BY bits DESC, cidr) AS cidr
    FROM $ipv4_numbers JOIN $valid_ranges ON number >> (32 - bits) = base >> (32 - bits)
    GROUP BY text
)
SELECT ip, cidr, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM $archived_events JOIN holders USING (ip)
GROUP BY ip, cidr
