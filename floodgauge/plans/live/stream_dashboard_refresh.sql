WITH named AS (SELECT * FROM readable_alerts WHERE source_ip IS NOT NULL)
SELECT panel, shown_time, source_ip, alert_type, message_id, amount FROM (
    SELECT 'records' AS panel, count(*) AS amount FROM messages
    UNION ALL BY NAME
    SELECT 'alerts' AS panel, count(*) AS amount FROM readable_alerts
    UNION ALL BY NAME
    SELECT 'unique_sources' AS panel, count(DISTINCT source_ip) AS amount
    FROM messages WHERE valid_source
    UNION ALL BY NAME
    SELECT 'oldest' AS panel, min(ts) AS shown_time FROM messages
    UNION ALL BY NAME
    SELECT 'newest' AS panel, max(ts) AS shown_time FROM messages
    UNION ALL BY NAME
    SELECT 'volume' AS panel, minute_start AS shown_time, count(ts) AS amount
    FROM (
        SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
            AS minute_start
        FROM messages)
    LEFT JOIN messages USING (minute_start) GROUP BY minute_start
    UNION ALL BY NAME
    SELECT 'heat_map' AS panel, source_ip, alert_type, count(message_id) AS amount
    FROM (SELECT DISTINCT source_ip FROM named) CROSS JOIN (SELECT DISTINCT alert_type FROM named)
    LEFT JOIN named USING (source_ip, alert_type) GROUP BY source_ip, alert_type
    UNION ALL BY NAME
    SELECT 'timeline' AS panel, detected_at AS shown_time, source_ip, alert_type, message_id
    FROM readable_alerts
    UNION ALL BY NAME
    SELECT 'recent' AS panel, ts AS shown_time, source_ip, alert_type, message_id,
        row_number() OVER (ORDER BY ts DESC, message_id DESC) AS amount
    FROM readable_alerts WHERE ts IS NOT NULL QUALIFY amount <= 20)
