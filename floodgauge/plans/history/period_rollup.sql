SELECT grain,
    CASE grain WHEN 'minute' THEN minute_start WHEN 'hour' THEN date_trunc('hour', ts)
        WHEN 'day' THEN date_trunc('day', ts) END AS period_start,
    count(ts) AS records, count(*) FILTER (is_attack) AS attack_records,
    count(DISTINCT source_ip) FILTER (valid_source) AS sources,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
    coalesce(sum(bytes_received), 0)::BIGINT AS bytes_received
FROM unnest(['minute', 'hour', 'day', 'total']) grains(grain) LEFT JOIN timed_rows ON true
GROUP BY 1, 2 HAVING records > 0 OR grain = 'total'
