SELECT stored.event_time, stored.source_ip, stored.dest_ip, stored.packet_size,
    stored.response_time_ms, reasons
FROM (
    SELECT stored, [reason FOR reason IN [
        CASE WHEN event_time IS NULL THEN 'missing_timestamp'
            WHEN ts IS NULL THEN 'corrupt_timestamp' END,
        CASE WHEN source_ip IS NULL THEN 'missing_source_ip'
            WHEN NOT valid_source THEN 'malformed_source_ip' END,
        CASE WHEN size_outlier THEN 'packet_size_outlier' END,
        CASE WHEN time_outlier THEN 'response_time_outlier' END] IF reason IS NOT NULL] AS reasons
    FROM log_rows)
WHERE len(reasons) > 0
