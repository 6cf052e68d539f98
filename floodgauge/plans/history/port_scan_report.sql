SELECT source_ip, count(DISTINCT dest_port) AS ports, min(dest_port) AS lowest_port,
    max(dest_port) AS highest_port, count(*) AS records, count(DISTINCT dest_ip) AS targets,
    max(of_minute) AS peak_ports_per_minute, max(of_run) AS longest_run
FROM (
    SELECT *, count(DISTINCT dest_port) OVER (PARTITION BY source_ip, minute_start) AS of_minute,
        count(DISTINCT dest_port) OVER (PARTITION BY source_ip, run) AS of_run
    FROM (
        SELECT *, dest_port - dense_rank() OVER (PARTITION BY source_ip ORDER BY dest_port) AS run
        FROM attributed_rows WHERE dest_port IS NOT NULL))
GROUP BY source_ip HAVING ports > 10
