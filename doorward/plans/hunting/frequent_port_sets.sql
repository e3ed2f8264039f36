WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY ip, event_time::DATE) AS probe, port
    FROM $attributable_events
    WHERE action = 'port_scan' AND port BETWEEN 1 AND 65535
), common AS (
    SELECT * FROM items QUALIFY 20 * count(*) OVER (PARTITION BY port) >= max(probe) OVER ()
), subsets AS (
    SELECT probe, [port] AS members FROM common
    UNION ALL
    SELECT probe, list_append(members, port)
    FROM subsets JOIN common USING (probe)
    WHERE port > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, ',') AS ports, len(members)::INTEGER AS size,
       count(*) AS probes, count(*) / (SELECT max(probe) FROM items) AS support
FROM subsets
WHERE len(members) > 1
GROUP BY members
HAVING 20 * count(*) >= (SELECT max(probe) FROM items)
