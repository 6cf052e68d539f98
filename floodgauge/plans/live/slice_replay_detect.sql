WITH RECURSIVE sliced AS MATERIALIZED (
    SELECT *, ts AS received_at, row_number() OVER (ORDER BY ts, dest_port NULLS FIRST)
        AS message_id
    FROM csv_records WHERE ts BETWEEN '2025-08-12 21:00:00' AND '2025-08-12 21:15:00'
), numbered AS MATERIALIZED (
    SELECT message_id, source_ip, received_at, dest_port,
        row_number() OVER (PARTITION BY source_ip ORDER BY received_at, message_id) AS turn
    FROM sliced WHERE source_ip IS NOT NULL
), walk AS (
    SELECT source_ip, 0::BIGINT AS turn, NULL::BIGINT AS message_id, NULL::TIMESTAMP AS received_at,
        0::BIGINT AS request_count, []::BIGINT[] AS ports, NULL::TIMESTAMP AS grew_at,
        NULL::TIMESTAMP AS first_seen
    FROM numbered WHERE turn = 1
    UNION ALL
    SELECT source_ip, turn, message_id, received_at, counted + 1,
        if(dest_port IS NULL OR dest_port IN held, held, list_append(held, dest_port)),
        if(dest_port IS NULL OR dest_port IN held, grew_at, received_at), first_seen
    FROM (
        SELECT m.*, w.grew_at,
            if(m.received_at <= w.received_at + INTERVAL 60 SECOND, w.request_count, 0) AS counted,
            if(m.received_at <= w.grew_at + INTERVAL 60 SECOND, w.ports, []) AS held,
            if(m.received_at <= w.first_seen + INTERVAL 1 HOUR, w.first_seen, m.received_at)
                AS first_seen
        FROM walk w JOIN numbered m ON m.source_ip = w.source_ip AND m.turn = w.turn + 1)
), judged AS (
    SELECT sliced.*, request_count, ports,
        coalesce(protocol = 'TCP' AND flags = 'SYN' AND response_time_ms IS NULL
            AND coalesce(packet_size, 0) < 100, false) AS syn_suspect,
        coalesce(dest_port IN (80, 443, 8080) AND http_method IN ('GET', 'POST'), false)
            AS http_suspect,
        coalesce(protocol = 'UDP' AND packet_size > 2000, false) AS udp_suspect,
        (SELECT arg_min(w.attack_type, w.window_id) FROM attack_schedule w
            WHERE ts >= w.starts_at AND ts < w.ends_at) AS announced
    FROM sliced LEFT JOIN walk USING (message_id))
SELECT alert_type, count(*) AS alerts, count(DISTINCT source_ip) AS sources, min(ts) AS first_ts,
    max(ts) AS last_ts
FROM judged, LATERAL (VALUES
    ('HIGH_REQUEST_RATE', request_count > 5), ('PORT_SCAN', len(ports) > 3),
    ('SYN_FLOOD_SUSPECT', syn_suspect), ('HTTP_FLOOD_SUSPECT', http_suspect),
    ('UDP_AMPLIFICATION_SUSPECT', udp_suspect), ('KNOWN_' || upper(announced),
        announced IS NOT NULL)
) alert(alert_type, raised)
WHERE raised GROUP BY ALL
