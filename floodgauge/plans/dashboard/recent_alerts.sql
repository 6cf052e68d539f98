SELECT row_number() OVER (ORDER BY ts DESC, message_id DESC) AS place, message_id,
    strftime(ts, '%H:%M:%S') AS clock_time, alert_type, source_ip, severity, confidence
FROM readable_alerts WHERE ts <= '2025-08-12 23:00:00' QUALIFY place <= 20
