SELECT event_time, source_ip, dest_ip, source_port, dest_port, copies, variants
FROM (
    SELECT * EXCLUDE (packet_size, response_time_ms), count(*) AS copies,
        count(DISTINCT [packet_size, response_time_ms]) AS variants
    FROM traffic_log GROUP BY ALL)
WHERE copies > 1
