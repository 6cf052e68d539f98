SELECT ts,
    source_ip, dest_ip, source_port, dest_port, protocol, packet_size, ttl, flags,
    response_time_ms, country, service, bytes_sent, bytes_received, packets_sent,
    packets_received, session_id, is_attack, attack_type, http_method, uri_path, status_code,
    user_agent
FROM clean_records
