SELECT source_ip, minute_start, count(*) AS requests,
    count(*) FILTER (protocol = 'TCP') / count(*) AS tcp_share,
    count(*) FILTER (protocol = 'UDP') / count(*) AS udp_share,
    count(*) FILTER (flags = 'SYN') / count(*) AS syn_share,
    count(*) FILTER (flags = 'ACK') / count(*) AS ack_share,
    count(*) FILTER (flags = 'PSH,ACK') / count(*) AS psh_ack_share,
    count(*) FILTER (flags = 'FIN,ACK') / count(*) AS fin_ack_share,
    count(*) FILTER (flags IS NULL) / count(*) AS no_flag_share,
    list_sort(list_distinct(list(flags))) AS flag_patterns
FROM clean_records GROUP BY ALL
