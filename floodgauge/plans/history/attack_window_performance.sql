WITH phases AS (
    SELECT window_id, 'during' AS phase, starts_at, ends_at FROM attack_schedule
    UNION ALL
    SELECT window_id, 'before', starts_at - INTERVAL 10 MINUTE, starts_at FROM attack_schedule)
SELECT window_id, phase, count(ts) AS records,
    CASE WHEN ends_at > starts_at THEN count(ts) / epoch(ends_at - starts_at) END
        AS records_per_second,
    count(ts) - count(response_time_ms) AS unanswered_records,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    avg(response_time_ms) AS mean_ms, quantile_cont(response_time_ms, 0.5) AS p50_ms,
    quantile_cont(response_time_ms, 0.99) AS p99_ms
FROM phases LEFT JOIN clean_records ON ts >= starts_at AND ts < ends_at
GROUP BY window_id, phase, starts_at, ends_at
