SELECT row_number() OVER (ORDER BY received_at DESC, message_id DESC) AS place, message_id,
    received_at, ts, source_ip, dest_ip, protocol, dest_port, packet_size
FROM messages WHERE ts IS NULL OR ts <= '2025-08-12 23:00:00' QUALIFY place <= 100
