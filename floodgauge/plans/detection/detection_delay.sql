WITH hits AS (
    SELECT ts, 'HIGH_REQUEST_RATE' AS rule FROM trailing_minutes WHERE requests_60s > 100
    UNION SELECT ts, 'PORT_SCAN' FROM trailing_minutes WHERE ports_60s > 10
    UNION SELECT ts, 'SYN_FLOOD_SUSPECT' FROM attributed_rows WHERE syn_suspect
    UNION SELECT ts, 'HTTP_FLOOD_SUSPECT' FROM attributed_rows WHERE http_suspect
    UNION SELECT ts, 'UDP_AMPLIFICATION_SUSPECT' FROM attributed_rows WHERE udp_suspect
), attacks AS (
    SELECT window_id, ends_at, (SELECT min(ts) FROM attributed_rows r WHERE is_attack
        AND r.attack_type = w.attack_type AND ts >= starts_at AND ts < ends_at) AS attack_start
    FROM attack_schedule w)
SELECT *, (epoch_us(first_alert) - epoch_us(attack_start)) / 1e6 AS delay_seconds
FROM (
    SELECT window_id, alert_type, attack_start, (SELECT min(ts) FROM hits
        WHERE rule = alert_type AND ts >= attack_start AND ts < ends_at) AS first_alert
    FROM attacks, unnest(['HIGH_REQUEST_RATE', 'PORT_SCAN', 'SYN_FLOOD_SUSPECT',
        'HTTP_FLOOD_SUSPECT', 'UDP_AMPLIFICATION_SUSPECT']) names(alert_type))
