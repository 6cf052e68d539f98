SELECT coalesce(country, 'UNKNOWN') AS country, count(*) AS records,
    count(*) / sum(count(*)) OVER () AS share_of_all, count(*) FILTER (is_attack) AS attack_records,
    attack_records / records AS attack_share,
    count(DISTINCT source_ip) FILTER (valid_source) AS sources,
    count(DISTINCT source_ip) FILTER (valid_source AND is_attack) AS attacking_sources
FROM log_rows GROUP BY 1
