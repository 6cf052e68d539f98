SELECT CASE WHEN event_time IS NULL THEN 'missing' WHEN ts IS NULL THEN 'corrupt' ELSE 'valid' END
        AS verdict,
    CASE WHEN ts IS NULL THEN event_time END AS corrupt_text,
    count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
FROM log_rows GROUP BY ALL
