WITH judged AS (
    SELECT *, CASE WHEN payload_form = 'unreadable' THEN 'bad_payload'
        WHEN ts IS NULL THEN 'bad_time' WHEN NOT valid_source THEN 'bad_source'
        WHEN packet_size NOT BETWEEN 20 AND 65535 OR response_time_ms < 0
            OR response_time_ms >= 1000000 THEN 'outlier' ELSE 'stored' END AS outcome
    FROM payloads)
SELECT message_id, outcome, ts, source_ip, dest_ip, bytes_sent, status_code,
    ts::DATE AS event_date, hour(ts) AS event_hour
FROM judged WHERE outcome = 'stored'
UNION ALL BY NAME SELECT message_id, outcome FROM judged WHERE outcome <> 'stored'
