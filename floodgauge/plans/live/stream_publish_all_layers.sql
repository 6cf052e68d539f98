WITH totals AS (
    SELECT source_ip, date_trunc('minute', received_at) AS arrival_minute, count(*) AS total
    FROM messages WHERE source_ip IS NOT NULL GROUP BY ALL
), normal AS (
    SELECT arrival_minute + to_minutes(later) AS arrival_minute,
        avg(total) AS mean, stddev_samp(total) AS deviation
    FROM totals, range(1, 6) steps(later)
    GROUP BY 1 HAVING count(*) >= 10 AND min(total) < max(total)
), judged AS (
    SELECT messages.*, request_count, ports, mean, deviation, daily.*,
        min(messages.received_at) OVER (PARTITION BY messages.source_ip) AS first_arrival
    FROM messages LEFT JOIN message_states USING (message_id)
    LEFT JOIN normal ON arrival_minute = date_trunc('minute', messages.received_at)
    LEFT JOIN (VALUES (15, 25, 'syn_flood'), (40, 50, 'http_flood'), (70, 80, 'udp_flood'),
        (95, 105, 'amplification')) daily(opens, closes, announced)
        ON 60 * hour(ts) + minute(ts) BETWEEN opens AND closes - 1)
SELECT message_id, alert.alert_type, ts, source_ip, alert.severity,
    alert.confidence::DOUBLE AS confidence, alert.metric::BIGINT AS metric,
    alert.threshold::DOUBLE AS threshold,
    if(alert.alert_type = 'ANOMALOUS_TRAFFIC', mean, NULL) AS baseline_avg,
    if(alert.alert_type = 'ANOMALOUS_TRAFFIC', deviation, NULL) AS baseline_std,
    if(starts_with(alert.alert_type, 'KNOWN_'), announced, NULL) AS attack_type,
    if(starts_with(alert.alert_type, 'KNOWN_'), opens || '-' || closes, NULL) AS daily_window
FROM judged, LATERAL (VALUES
    ('HIGH_REQUEST_RATE', 'HIGH', 0.9, request_count, 5, request_count > 5),
    ('PORT_SCAN', 'MEDIUM', 0.8, len(ports), 3, len(ports) > 3),
    ('NEW_IP_ATTACK', 'HIGH', 0.85, request_count, 2,
        request_count > 2 AND received_at < first_arrival + INTERVAL 60 SECOND),
    ('ANOMALOUS_TRAFFIC', 'MEDIUM', 0.7, request_count, mean + 2 * deviation,
        request_count > mean + 2 * deviation + 1e-9),
    ('SYN_FLOOD_SUSPECT', 'MEDIUM', 0.6, NULL, NULL, protocol = 'TCP' AND flags = 'SYN'
        AND response_time_ms IS NULL AND coalesce(packet_size, 0) < 100),
    ('HTTP_FLOOD_SUSPECT', 'MEDIUM', 0.5, NULL, NULL,
        dest_port IN (80, 443, 8080) AND http_method IN ('GET', 'POST')),
    ('UDP_AMPLIFICATION_SUSPECT', 'HIGH', 0.8, NULL, NULL, protocol = 'UDP' AND packet_size > 2000),
    ('KNOWN_' || upper(announced), 'HIGH', 0.95, NULL, NULL, announced IS NOT NULL)
) alert(alert_type, severity, confidence, metric, threshold, raised)
WHERE raised
