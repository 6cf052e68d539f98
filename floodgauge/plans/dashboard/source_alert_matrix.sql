WITH named AS (SELECT * FROM readable_alerts WHERE source_ip IS NOT NULL)
SELECT source_ip, alert_type, count(message_id) AS alerts
FROM (SELECT DISTINCT source_ip FROM named) CROSS JOIN (SELECT DISTINCT alert_type FROM named)
LEFT JOIN named USING (source_ip, alert_type) GROUP BY ALL
