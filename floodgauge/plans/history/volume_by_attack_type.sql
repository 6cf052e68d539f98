SELECT minute_start, count(*) FILTER (attack_type = 'syn_flood') AS syn_flood,
    count(*) FILTER (attack_type = 'http_flood') AS http_flood,
    count(*) FILTER (attack_type = 'udp_flood') AS udp_flood,
    count(*) FILTER (attack_type = 'amplification') AS amplification,
    count(attack_type) - syn_flood - http_flood - udp_flood - amplification AS other_type,
    count(*) - count(attack_type) AS no_type, count(*) AS records
FROM timed_rows GROUP BY minute_start
