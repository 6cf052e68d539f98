WITH instants AS (
    SELECT source_ip, ts, count(*) AS alerts,
        ts > lag(ts) OVER (PARTITION BY source_ip ORDER BY ts) + INTERVAL 60 SECOND AS opens
    FROM attributed_rows GROUP BY source_ip, ts)
SELECT source_ip, ts,
    (sum(alerts) OVER (PARTITION BY source_ip, session_no ORDER BY ts))::BIGINT AS session_requests,
    alerts, 'HIGH' AS severity, 0.9::DOUBLE AS confidence
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_ip ORDER BY ts) AS session_no
    FROM instants)
QUALIFY session_requests > 5
