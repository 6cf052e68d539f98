SELECT attack_type, count(*) AS records,
    100.0 * count(*) / (SELECT count(*) FROM clean_records) AS percent_of_traffic,
    count(DISTINCT source_ip) AS sources, count(DISTINCT dest_ip) AS targets,
    min(ts) AS first_ts, max(ts) AS last_ts,
    first(minute_start ORDER BY of_minute DESC, minute_start) AS peak_minute,
    max(of_minute) AS peak_records,
    first(source_ip ORDER BY of_source DESC, source_ip) AS top_source,
    first(dest_ip ORDER BY of_target DESC, dest_ip) AS top_target
FROM (
    SELECT *, count(*) OVER (PARTITION BY attack_type, minute_start) AS of_minute,
        count(*) OVER (PARTITION BY attack_type, source_ip) AS of_source,
        count(dest_ip) OVER (PARTITION BY attack_type, dest_ip) AS of_target
    FROM clean_records WHERE is_attack AND attack_type IS NOT NULL)
GROUP BY attack_type
