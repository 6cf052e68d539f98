-- Every CSV line with its kind and its fields without quoting.
SELECT file_name, line_no,
    CASE WHEN line_text =
            'timestamp,source_ip,dest_ip,source_port,dest_port,protocol,packet_size,ttl,'
            || 'flags,response_time_ms,country,service,bytes_sent,bytes_received,packets_sent,'
            || 'packets_received,session_id,is_attack,attack_type,http_method,uri_path,'
            || 'status_code,user_agent' THEN 'header'
        WHEN line_text = '' THEN 'empty'
        WHEN len(parts) = 23 AND array_to_string(parts, ',') = line_text THEN 'well_formed'
        ELSE 'malformed' END AS kind,
    [if(part LIKE '"%"', replace(part[2:-2], '""', '"'), part) FOR part IN parts] AS fields
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1) AS parts
    FROM traffic_csv_lines)
