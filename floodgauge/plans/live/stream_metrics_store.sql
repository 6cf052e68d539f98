SELECT minute_start, count(*) AS records, count(*) FILTER (is_attack) AS attack_records,
    count(*) FILTER (protocol = 'TCP') AS tcp_records,
    count(*) FILTER (protocol = 'UDP') AS udp_records,
    count(DISTINCT source_ip) FILTER (valid_source) AS sources,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent
FROM messages WHERE ts IS NOT NULL GROUP BY ALL
