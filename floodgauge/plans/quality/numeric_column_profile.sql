SELECT column_name, count(value) AS filled, count(DISTINCT value) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, median(value) AS median_value
FROM unnest(['source_port', 'dest_port', 'packet_size', 'ttl', 'response_time_ms', 'bytes_sent',
    'bytes_received', 'packets_sent', 'packets_received', 'status_code']) c(column_name)
LEFT JOIN finite_values USING (column_name) GROUP BY ALL
