SELECT ts, source_ip, dest_ip, window_id::BIGINT AS window_id, alert_type, 'HIGH' AS severity,
    0.95::DOUBLE AS confidence
FROM (SELECT *, epoch(ts - min(ts) OVER ()) / 60 AS elapsed FROM timed_rows)
JOIN (VALUES
    (1, 15, 25, 'KNOWN_SYN_FLOOD'),
    (2, 40, 50, 'KNOWN_HTTP_FLOOD'),
    (3, 70, 80, 'KNOWN_UDP_FLOOD'),
    (4, 95, 105, 'KNOWN_AMPLIFICATION')
) plan(window_id, from_minute, to_minute, alert_type)
ON elapsed >= from_minute AND elapsed < to_minute
