WITH cut AS (SELECT TIMESTAMP '2025-08-12 23:00:00' AS as_of),
rates AS (
    SELECT count(*) AS requests FROM attributed_messages, cut
    WHERE ts >= as_of - INTERVAL 5 MINUTE AND ts < as_of GROUP BY source_ip, minute_start)
SELECT as_of, min(ts) AS oldest_ts, max(ts) AS newest_ts,
    (epoch_us(max(ts)) - epoch_us(min(ts))) // 60000000 AS duration_minutes,
    count(message_id) AS total_records, (SELECT count(*) FROM readable_alerts) AS total_alerts,
    count(*) FILTER (ts <= as_of) AS records_as_of,
    (SELECT count(*) FROM readable_alerts a WHERE a.ts <= as_of) AS alerts_as_of,
    count(DISTINCT source_ip) FILTER (ts <= as_of AND valid_source) AS unique_sources,
    (SELECT if(count(*) >= 10, avg(requests), 0) FROM rates) AS baseline_avg,
    (SELECT if(count(*) >= 10, stddev_samp(requests), 0) FROM rates) AS baseline_std
FROM cut LEFT JOIN messages ON true GROUP BY as_of
