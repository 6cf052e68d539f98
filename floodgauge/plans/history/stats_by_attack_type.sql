SELECT coalesce(attack_type, 'none') AS attack_type, column_name, count(value) AS filled,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.95) AS p95
FROM clean_records UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (packet_size, response_time_ms, bytes_received, ttl))
GROUP BY 1, 2
