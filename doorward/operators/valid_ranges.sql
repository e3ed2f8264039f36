-- The well-formed blocked ranges, each with its address as a number and its prefix length.
SELECT cidr, number AS base, TRY_CAST(split_part(cidr, '/', 2) AS INTEGER) AS bits
FROM blocked_ranges JOIN $ipv4_numbers ON text = split_part(cidr, '/', 1)
WHERE regexp_full_match(cidr, '[^/]*/(0|[1-9][0-9]?)') AND bits <= 32
