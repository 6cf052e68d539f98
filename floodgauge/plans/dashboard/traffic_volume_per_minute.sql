SELECT minute_start, count(ts) AS records
FROM (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
        AS minute_start
    FROM messages)
LEFT JOIN messages USING (minute_start) GROUP BY ALL
