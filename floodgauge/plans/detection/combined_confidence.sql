SELECT source_ip, minute_start, sum(raised)::BIGINT AS alerts,
    list(alert_type ORDER BY alert_type) AS alert_types,
    count(DISTINCT CASE WHEN alert_type IN ('HIGH_REQUEST_RATE', 'PORT_SCAN', 'NEW_IP_ATTACK')
        THEN 1
        WHEN alert_type = 'ANOMALOUS_TRAFFIC' THEN 2 WHEN starts_with(alert_type, 'KNOWN_') THEN 4
        WHEN ends_with(alert_type, '_SUSPECT') THEN 3 END) AS layers,
    1 - product(1 - least(greatest(best, 0), 1)) AS combined_confidence
FROM (
    SELECT source_ip, minute_start, alert_type, count(*) AS raised, max(confidence) AS best
    FROM readable_alerts WHERE ts IS NOT NULL AND valid_source GROUP BY ALL)
GROUP BY ALL
