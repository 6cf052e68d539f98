SELECT *, bytes_received / bytes_sent AS amplification
FROM (
    SELECT source_ip, minute_start, count(*) AS records, sum(r.bytes_sent)::BIGINT AS bytes_sent,
        sum(r.bytes_received)::BIGINT AS bytes_received
    FROM attributed_rows r
    WHERE protocol = 'UDP' AND (source_port IN (53, 123) OR dest_port IN (53, 123))
        AND r.bytes_sent IS NOT NULL AND r.bytes_received IS NOT NULL
    GROUP BY ALL)
WHERE bytes_sent > 0 AND bytes_received > 10 * bytes_sent
