SELECT is_attack, coalesce(protocol, 'UNKNOWN') AS protocol, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY is_attack) AS share_of_class,
    count(*) / sum(count(*)) OVER () AS share_of_all
FROM log_rows WHERE is_attack IS NOT NULL GROUP BY 1, 2
