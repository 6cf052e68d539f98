SELECT row_number() OVER (ORDER BY count(*) DESC, source_ip) AS place, source_ip,
    count(*) AS records, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
    count(DISTINCT dest_ip) AS targets, count(DISTINCT dest_port) AS ports,
    list_sort(list_distinct(list(attack_type))) AS attack_types, max(of_minute) AS peak_per_minute,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_ip, minute_start) AS of_minute
    FROM clean_records WHERE is_attack)
GROUP BY source_ip QUALIFY place <= 100
