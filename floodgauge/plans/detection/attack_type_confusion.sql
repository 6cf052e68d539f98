SELECT if(is_attack, coalesce(attack_type, 'untyped'), 'normal') AS actual_type,
    CASE WHEN syn_suspect THEN 'syn_flood' WHEN http_suspect THEN 'http_flood'
        WHEN udp_suspect THEN 'amplification' ELSE 'normal' END AS predicted_type,
    count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY actual_type) AS share_of_actual
FROM clean_records WHERE is_attack IS NOT NULL GROUP BY 1, 2
