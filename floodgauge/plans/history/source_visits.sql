WITH gaps AS (
    SELECT source_ip, ts,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY source_ip ORDER BY ts)) / 1e6 AS gap
    FROM attributed_rows)
SELECT source_ip, visit_no, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS requests,
    max(gap) FILTER (gap > 3600) AS absent_seconds
FROM (
    SELECT *, 1 + count(*) FILTER (gap > 3600) OVER (PARTITION BY source_ip ORDER BY ts) AS visit_no
    FROM gaps)
GROUP BY ALL
