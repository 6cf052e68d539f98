SELECT m.source_ip, m.minute_start, requests, count(a.ts) AS prior_alerts,
    max(confidence) AS max_confidence, max(a.ts) AS last_alert_ts
FROM (SELECT source_ip, minute_start, count(*) AS requests FROM attributed_messages GROUP BY ALL) m
LEFT JOIN readable_alerts a ON a.source_ip = m.source_ip
    AND a.ts >= m.minute_start - INTERVAL 1 HOUR AND a.ts < m.minute_start
GROUP BY ALL
