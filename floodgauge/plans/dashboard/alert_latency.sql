SELECT date_trunc('hour', detected_at) AS hour_start, alert_type, count(*) AS alerts,
    avg(latency) AS mean_seconds, quantile_cont(latency, 0.5) AS p50_seconds,
    quantile_cont(latency, 0.95) AS p95_seconds, max(latency) AS max_seconds
FROM (SELECT *, (epoch_us(detected_at) - epoch_us(ts)) / 1e6 AS latency FROM readable_alerts)
WHERE ts IS NOT NULL GROUP BY ALL
