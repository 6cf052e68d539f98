-- What each source did in each clock minute.
SELECT source_ip, minute_start, count(*) AS requests, count(DISTINCT dest_port) AS ports,
    count(*) FILTER (syn_suspect) AS syn_rows, count(*) FILTER (http_suspect) AS http_rows,
    count(*) FILTER (udp_suspect) AS udp_rows, avg(is_attack::INT) > 0.5 AS attack_label
FROM attributed_rows GROUP BY ALL
