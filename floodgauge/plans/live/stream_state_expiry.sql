SELECT * FROM (
    SELECT source_ip,
        CASE WHEN clock <= received_at + INTERVAL 60 SECOND THEN request_count END AS request_count,
        CASE WHEN clock <= grew_at + INTERVAL 60 SECOND THEN list_sort(ports) END AS ports,
        CASE WHEN clock <= first_seen + INTERVAL 1 HOUR THEN first_seen END AS first_seen
    FROM message_states, (SELECT max(received_at) AS clock FROM traffic_messages)
    QUALIFY turn = max(turn) OVER (PARTITION BY source_ip))
WHERE request_count IS NOT NULL OR ports IS NOT NULL OR first_seen IS NOT NULL
