SELECT message_id, detected_at, alert_type, severity, source_ip,
    CASE WHEN alert_type = 'ANOMALOUS_TRAFFIC' THEN 'INFO' WHEN severity = 'HIGH' THEN 'IMMEDIATE'
        ELSE 'WARNING' END AS tier
FROM readable_alerts
