-- The detector's state after each message, worked out one message at a time.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT message_id, source_ip, received_at, dest_port,
        row_number() OVER (PARTITION BY source_ip ORDER BY received_at, message_id) AS turn
    FROM messages WHERE source_ip IS NOT NULL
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
)
SELECT * FROM walk WHERE turn > 0
