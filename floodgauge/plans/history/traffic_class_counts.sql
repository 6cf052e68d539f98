SELECT CASE WHEN is_attack IS NULL THEN 'unlabelled' WHEN NOT is_attack THEN 'normal'
        ELSE coalesce(attack_type, 'untyped') END AS traffic_class,
    count(*) AS records, 100.0 * count(*) / sum(count(*)) OVER () AS percent_of_log,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) / 25 / 60 AS estimated_minutes
FROM log_rows GROUP BY 1
