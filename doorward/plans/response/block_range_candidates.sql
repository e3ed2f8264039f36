WITH networks AS (
    SELECT length, (number >> (32 - length)) << (32 - length) AS low, low + (1::BIGINT << (32 - length)) - 1 AS high,
           count(*) FILTER (hostile) AS hostile_ips, count(*) FILTER (NOT hostile) AS harmless_ips
    FROM $latest_verdicts JOIN $ipv4_numbers ON ip = text, range(16, 32) AS lengths(length)
    GROUP BY 1, 2
    HAVING hostile_ips >= 5 AND hostile_ips >= 4 * harmless_ips
       AND count(DISTINCT number >> (31 - length)) FILTER (hostile) = 2
), proposed AS (
    SELECT *, EXISTS (FROM $valid_ranges
                      WHERE bits <= length AND low >> (32 - bits) = base >> (32 - bits)) AS is_blocked
    FROM networks AS own
    WHERE NOT EXISTS (FROM networks WHERE length < own.length AND own.low BETWEEN low AND high)
), traffic AS (
    SELECT number, action FROM event_archive JOIN $ipv4_numbers ON ip = text
)
SELECT format('{}.{}.{}.{}/{}', low >> 24, (low >> 16) & 255, (low >> 8) & 255, low & 255, length) AS cidr,
       is_blocked, hostile_ips, harmless_ips, count(DISTINCT number) AS active_ips, count(number) AS events,
       count(*) FILTER (action = 'login_ok') AS logins
FROM proposed LEFT JOIN traffic ON number BETWEEN low AND high
GROUP BY low, length, is_blocked, hostile_ips, harmless_ips
