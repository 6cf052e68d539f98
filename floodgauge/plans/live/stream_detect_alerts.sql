WITH judged AS (
    SELECT messages.*, request_count, ports,
        coalesce(protocol = 'TCP' AND flags = 'SYN' AND response_time_ms IS NULL
            AND coalesce(packet_size, 0) < 100, false) AS syn_suspect,
        coalesce(dest_port IN (80, 443, 8080) AND http_method IN ('GET', 'POST'), false)
            AS http_suspect,
        coalesce(protocol = 'UDP' AND packet_size > 2000, false) AS udp_suspect,
        (SELECT arg_min(w.attack_type, w.window_id) FROM attack_schedule w
            WHERE ts >= w.starts_at AND ts < w.ends_at) AS announced
    FROM messages LEFT JOIN message_states USING (message_id))
SELECT message_id, alert.alert_type, ts, source_ip, alert.severity,
    alert.confidence::DOUBLE AS confidence, alert.metric::BIGINT AS metric
FROM judged, LATERAL (VALUES
    ('HIGH_REQUEST_RATE', 'HIGH', 0.9, request_count, request_count > 5),
    ('PORT_SCAN', 'MEDIUM', 0.8, len(ports), len(ports) > 3),
    ('SYN_FLOOD_SUSPECT', 'MEDIUM', 0.6, NULL, syn_suspect),
    ('HTTP_FLOOD_SUSPECT', 'MEDIUM', 0.5, NULL, http_suspect),
    ('UDP_AMPLIFICATION_SUSPECT', 'HIGH', 0.8, NULL, udp_suspect),
    ('KNOWN_' || upper(announced), 'HIGH', 0.95, NULL, announced IS NOT NULL)
) alert(alert_type, severity, confidence, metric, raised)
WHERE raised
