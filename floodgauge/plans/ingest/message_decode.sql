SELECT message_id, payload_form, ts, source_ip, dest_ip, protocol, is_attack, source_port,
    dest_port, packet_size, flags, response_time_ms, http_method
FROM messages
