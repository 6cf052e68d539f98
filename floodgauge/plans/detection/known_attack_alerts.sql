SELECT ts, source_ip, dest_ip, window_id, 'KNOWN_' || upper(attack_type) AS alert_type,
    'HIGH' AS severity, 0.95::DOUBLE AS confidence
FROM (
    SELECT ts, source_ip, dest_ip,
        (SELECT min(window_id) FROM attack_schedule WHERE ts >= starts_at AND ts < ends_at)
            AS window_id
    FROM timed_rows)
JOIN attack_schedule USING (window_id)
