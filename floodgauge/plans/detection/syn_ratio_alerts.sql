SELECT source_ip, minute_start, count(*) FILTER (flags = 'SYN') AS syn_packets,
    count(*) FILTER (flags IN ('ACK', 'PSH,ACK', 'FIN,ACK')) AS completed_packets,
    syn_packets / nullif(syn_packets + completed_packets, 0) AS syn_share
FROM attributed_rows WHERE protocol = 'TCP'
GROUP BY 1, 2 HAVING syn_packets >= 10 AND syn_packets > 4 * completed_packets
