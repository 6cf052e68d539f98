SELECT message_id, alert_type, row_number() OVER series AS place, detected_at, source_ip,
    (epoch_us(detected_at) - lag(epoch_us(detected_at)) OVER series) / 1e6 AS gap_seconds
FROM readable_alerts WINDOW series AS (PARTITION BY alert_type ORDER BY detected_at, message_id)
