SELECT minute_start, count(*) FILTER (delay <= 300) AS on_time_records,
    count(*) FILTER (delay > 300) AS late_records, count(*) AS corrected_records,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM messages)
WHERE ts IS NOT NULL GROUP BY ALL
