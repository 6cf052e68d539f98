SELECT source_ip, minute_start, count(*) AS packets, count(*) FILTER (packet_size < 100) AS tiny,
    count(*) FILTER (packet_size BETWEEN 100 AND 499) AS small,
    count(*) FILTER (packet_size BETWEEN 500 AND 1500) AS medium,
    count(*) FILTER (packet_size BETWEEN 1501 AND 2000) AS big,
    count(*) FILTER (packet_size > 2000) AS huge, median(packet_size) AS median_size
FROM clean_records WHERE packet_size IS NOT NULL GROUP BY ALL
