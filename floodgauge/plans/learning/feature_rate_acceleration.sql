WITH rates AS (SELECT source_ip, minute_start, count(*) AS requests FROM clean_records GROUP BY ALL)
SELECT r.*, r.requests - coalesce(a.requests, 0) AS rate_change,
    rate_change - (coalesce(a.requests, 0) - coalesce(b.requests, 0)) AS acceleration
FROM rates r
LEFT JOIN rates a ON a.source_ip = r.source_ip AND a.minute_start = r.minute_start - to_minutes(1)
LEFT JOIN rates b ON b.source_ip = r.source_ip AND b.minute_start = r.minute_start - to_minutes(2)
