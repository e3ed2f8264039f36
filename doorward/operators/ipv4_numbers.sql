-- Every text in the tables that is a strict IPv4 address, with its number.
WITH texts AS (
    SELECT ip AS text FROM event_archive
    UNION SELECT ip FROM ip_verdicts
    UNION SELECT split_part(cidr, '/', 1) FROM blocked_ranges
), octets AS (
    SELECT text, TRY_CAST(string_split(text, '.') AS BIGINT[]) AS parts
    FROM texts
    WHERE regexp_full_match(text, '(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}')
)
SELECT text, ((parts[1] * 256 + parts[2]) * 256 + parts[3]) * 256 + parts[4] AS number
FROM octets
WHERE list_max(parts) <= 255
