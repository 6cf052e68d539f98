WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY source_ip ORDER BY ts) + INTERVAL 60 SECOND AS opens
    FROM attributed_messages)
SELECT source_ip, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
    count(DISTINCT dest_ip) AS targets, count(*) FILTER (is_attack) AS attack_requests
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_ip ORDER BY ts) AS session_no
    FROM marked)
GROUP BY source_ip, session_no
