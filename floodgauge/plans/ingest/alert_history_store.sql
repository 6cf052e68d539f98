SELECT message_id, detected_at, detected_at::DATE AS alert_date, ts, alert_type, severity,
    source_ip, dest_ip, protocol, confidence, metric, threshold, dest_port, packet_size
FROM readable_alerts
