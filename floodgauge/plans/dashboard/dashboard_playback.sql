SELECT as_of, (SELECT count(*) FROM messages WHERE ts <= as_of) AS records,
    (SELECT count(*) FROM readable_alerts WHERE ts <= as_of) AS alerts,
    (SELECT count(DISTINCT source_ip) FROM attributed_messages WHERE ts <= as_of) AS unique_sources
FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 10 SECOND)) AS as_of FROM messages)
