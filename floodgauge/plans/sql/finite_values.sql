-- The log's numeric columns as one row per value, with NaN and infinities as null.
SELECT column_name, CASE WHEN isfinite(value) THEN value END AS value
FROM traffic_log UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    source_port, dest_port, packet_size, ttl, response_time_ms, bytes_sent, bytes_received,
    packets_sent, packets_received, status_code))
