WITH deciding AS (
    SELECT * FROM $valid_updates
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY effective_at DESC, update_id DESC) = 1
)
SELECT ip, update_id, effective_at, coalesce(original, false) AS was_listed
FROM (SELECT DISTINCT ip, true AS original FROM blacklist) FULL JOIN deciding USING (ip)
WHERE op IS NULL OR op = 'add'
