SELECT DISTINCT ts,
    source_ip, dest_ip, source_port, dest_port, protocol, packet_size, ttl, flags,
    response_time_ms, country, service, bytes_sent, bytes_received, packets_sent,
    packets_received, session_id, is_attack, attack_type, http_method, uri_path, status_code,
    user_agent,
    ts::DATE AS event_date, hour(ts) AS event_hour
FROM csv_records
WHERE ts IS NOT NULL AND valid_source AND coalesce(packet_size BETWEEN 20 AND 65535, true)
    AND coalesce(response_time_ms >= 0 AND response_time_ms < 1000000, true)
