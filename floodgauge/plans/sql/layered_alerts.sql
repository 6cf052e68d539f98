-- The alerts of all four layers per source and minute.
SELECT source_ip, minute_start, alert_type, severity, confidence::DOUBLE AS confidence, metric
FROM (
    SELECT *, minute_start = min(minute_start) OVER (PARTITION BY source_ip) AS is_first
    FROM source_minutes LEFT JOIN baselines USING (minute_start)
), LATERAL (VALUES
    ('HIGH_REQUEST_RATE', 'HIGH', 0.9, requests, requests > 100),
    ('NEW_IP_ATTACK', 'HIGH', 0.85, requests, is_first AND requests > 50),
    ('ANOMALOUS_TRAFFIC', 'MEDIUM', 0.7, requests, baseline_std > 0 AND requests > threshold),
    ('PORT_SCAN', 'MEDIUM', 0.8, ports, ports > 10),
    ('SYN_FLOOD_SUSPECT', 'MEDIUM', 0.6, syn_rows, syn_rows > 0),
    ('HTTP_FLOOD_SUSPECT', 'MEDIUM', 0.5, http_rows, http_rows > 0),
    ('UDP_AMPLIFICATION_SUSPECT', 'HIGH', 0.8, udp_rows, udp_rows > 0)
) alert(alert_type, severity, confidence, metric, raised)
WHERE raised
UNION ALL
SELECT source_ip, minute_start, 'KNOWN_' || upper(announced), 'HIGH', 0.95, count(*)
FROM (
    SELECT source_ip, minute_start,
        (SELECT arg_min(w.attack_type, w.window_id) FROM attack_schedule w
            WHERE ts >= w.starts_at AND ts < w.ends_at) AS announced
    FROM attributed_rows)
WHERE announced IS NOT NULL GROUP BY ALL
