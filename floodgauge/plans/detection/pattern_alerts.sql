SELECT ts, source_ip, dest_ip, protocol, source_port, dest_port, packet_size, alert_type, severity,
    confidence::DOUBLE AS confidence
FROM log_rows, LATERAL (VALUES
    ('SYN_FLOOD_SUSPECT', 'MEDIUM', 0.6, syn_suspect),
    ('HTTP_FLOOD_SUSPECT', 'MEDIUM', 0.5, http_suspect),
    ('UDP_AMPLIFICATION_SUSPECT', 'HIGH', 0.8, udp_suspect)
) alert(alert_type, severity, confidence, raised)
WHERE raised
