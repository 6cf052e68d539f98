SELECT source_ip,
    CASE WHEN source_ip IS NULL THEN 'missing' WHEN source_ip = '0.0.0.0' THEN 'unspecified'
        WHEN valid_source THEN 'valid' ELSE 'malformed' END AS verdict,
    count(*) AS records, count(*) FILTER (is_attack) AS attack_records
FROM log_rows GROUP BY ALL
