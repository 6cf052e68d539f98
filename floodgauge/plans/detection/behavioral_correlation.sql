SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, alert_type,
    count(DISTINCT source_ip) AS sources, count(*) AS alerts, count(DISTINCT dest_ip) AS targets,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM readable_alerts WHERE ts IS NOT NULL AND valid_source GROUP BY ALL HAVING sources >= 3
