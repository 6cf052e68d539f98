SELECT attack_type,
    row_number() OVER (PARTITION BY attack_type ORDER BY count(*) DESC, source_ip) AS place,
    source_ip, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY attack_type) AS share_of_type
FROM log_rows WHERE valid_source AND is_attack AND attack_type IS NOT NULL
GROUP BY attack_type, source_ip QUALIFY place <= 10
