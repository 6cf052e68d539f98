SELECT date_trunc('hour', ts) AS hour_start, dest_ip, count(*) FILTER (NOT live) AS history_records,
    count(*) FILTER (live) AS live_records, count(*) AS records,
    count(*) FILTER (is_attack) AS attack_records, max(ts) AS last_ts
FROM (
    SELECT ts, dest_ip, is_attack, false AS live FROM log_rows
    UNION ALL SELECT ts, dest_ip, is_attack, true FROM messages)
WHERE ts IS NOT NULL AND dest_ip IS NOT NULL GROUP BY ALL
