WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY ip) AS size FROM $scanned_ports QUALIFY size >= 10
)
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_ports,
       a.size + b.size - count(*) AS all_ports, shared_ports / all_ports AS similarity
FROM sized AS a JOIN sized AS b ON a.port = b.port AND a.ip < b.ip
GROUP BY a.ip, b.ip, a.size, b.size
HAVING 10 * shared_ports >= 7 * all_ports
