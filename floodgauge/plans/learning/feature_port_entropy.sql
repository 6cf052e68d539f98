SELECT source_ip, window_start, count(*) AS requests, count(DISTINCT dest_port) AS ports,
    entropy(dest_port) AS port_entropy,
    first(dest_port ORDER BY of_port DESC, dest_port) AS top_port
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_ip, window_start, dest_port) AS of_port
    FROM clean_records WHERE dest_port IS NOT NULL)
GROUP BY ALL
