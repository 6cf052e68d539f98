SELECT source_ip, first_seen, first(message_id ORDER BY ts, message_id) AS first_message_id,
    count(*) AS opening_requests, count(*) > 2 AS new_ip_attack
FROM (SELECT *, min(ts) OVER (PARTITION BY source_ip) AS first_seen FROM attributed_messages)
ANTI JOIN source_profiles USING (source_ip)
WHERE ts < first_seen + INTERVAL 60 SECOND GROUP BY ALL
