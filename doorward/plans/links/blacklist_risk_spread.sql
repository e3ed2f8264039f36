WITH RECURSIVE edges AS MATERIALIZED (
    SELECT 'ip:' || ip AS node, 'port:' || port AS neighbour FROM $scanned_ports
    UNION ALL
    SELECT 'port:' || port, 'ip:' || ip FROM $scanned_ports
), nodes AS MATERIALIZED (
    SELECT node, degree, is_seed, if(is_seed, 1 / count(*) OVER (PARTITION BY is_seed), 0) AS start
    FROM (
        SELECT node, count(*) AS degree, node IN (SELECT 'ip:' || ip FROM blacklist) AS is_seed
        FROM edges GROUP BY node
    )
), weights AS (
    SELECT 0 AS step, node, degree, start AS weight FROM nodes
    UNION ALL
    SELECT step + 1, nodes.node, nodes.degree, 0.15 * start + 0.85 * sum(weight / weights.degree)
    FROM weights JOIN edges USING (node) JOIN nodes ON nodes.node = neighbour
    WHERE step < 20
    GROUP BY step, nodes.node, nodes.degree, start
)
SELECT node[4:] AS ip, weight AS risk, is_seed AS blacklisted
FROM weights JOIN nodes USING (node)
WHERE step = 20 AND starts_with(node, 'ip:')
