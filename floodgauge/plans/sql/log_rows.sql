-- Every row of the log with blanks as null, its parsed time and what the rules make of it.
SELECT *, date_trunc('minute', ts) AS minute_start,
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    coalesce(source_ip <> '0.0.0.0'
        AND regexp_full_match(source_ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}'), false)
        AS valid_source,
    coalesce(packet_size NOT BETWEEN 20 AND 65535, false) AS size_outlier,
    coalesce(response_time_ms < 0 OR response_time_ms >= 1000000, false) AS time_outlier,
    coalesce(protocol = 'TCP' AND flags = 'SYN' AND response_time_ms IS NULL
        AND coalesce(packet_size, 0) < 100, false) AS syn_suspect,
    coalesce(dest_port IN (80, 443, 8080) AND http_method IN ('GET', 'POST'), false)
        AS http_suspect,
    coalesce(protocol = 'UDP' AND packet_size > 2000, false) AS udp_suspect
FROM (SELECT stored,
    CASE WHEN regexp_full_match(event_time,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND event_time NOT LIKE '0000%' THEN try_cast(event_time AS TIMESTAMP) END AS ts,
    CASE WHEN trim(event_time, ' ') NOT IN ('', 'nan', 'NaN') THEN event_time END AS event_time,
    CASE WHEN trim(source_ip, ' ') NOT IN ('', 'nan', 'NaN') THEN source_ip END AS source_ip,
    CASE WHEN trim(dest_ip, ' ') NOT IN ('', 'nan', 'NaN') THEN dest_ip END AS dest_ip,
    source_port,
    dest_port,
    CASE WHEN trim(protocol, ' ') NOT IN ('', 'nan', 'NaN') THEN protocol END AS protocol,
    packet_size,
    ttl,
    CASE WHEN trim(flags, ' ') NOT IN ('', 'nan', 'NaN') THEN flags END AS flags,
    CASE WHEN NOT isnan(response_time_ms) THEN response_time_ms END AS response_time_ms,
    CASE WHEN trim(country, ' ') NOT IN ('', 'nan', 'NaN') THEN country END AS country,
    CASE WHEN trim(service, ' ') NOT IN ('', 'nan', 'NaN') THEN service END AS service,
    bytes_sent,
    bytes_received,
    packets_sent,
    packets_received,
    CASE WHEN trim(session_id, ' ') NOT IN ('', 'nan', 'NaN') THEN session_id END AS session_id,
    is_attack,
    CASE WHEN trim(attack_type, ' ') NOT IN ('', 'nan', 'NaN') THEN attack_type END AS attack_type,
    CASE WHEN trim(http_method, ' ') NOT IN ('', 'nan', 'NaN') THEN http_method END AS http_method,
    CASE WHEN trim(uri_path, ' ') NOT IN ('', 'nan', 'NaN') THEN uri_path END AS uri_path,
    status_code,
    CASE WHEN trim(user_agent, ' ') NOT IN ('', 'nan', 'NaN') THEN user_agent END AS user_agent
FROM traffic_log stored)
