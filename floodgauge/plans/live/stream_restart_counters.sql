SELECT run_no, count(message_id) AS records, count(*) FILTER (request_count > 5) AS alerts,
    (sum(records) OVER (ORDER BY run_no))::BIGINT AS total_records,
    (sum(alerts) OVER (ORDER BY run_no))::BIGINT AS total_alerts
FROM range(1, 3) runs(run_no)
LEFT JOIN messages ON run_no = if(received_at < '2025-08-12 23:00:00', 1, 2)
LEFT JOIN message_states USING (message_id) GROUP BY run_no
