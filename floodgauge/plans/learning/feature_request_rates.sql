SELECT source_ip, ts,
    (sum(n) OVER (series RANGE 999999 PRECEDING))::BIGINT AS requests_1s,
    (sum(n) OVER (series RANGE 59999999 PRECEDING))::BIGINT AS requests_60s,
    (sum(n) OVER (series RANGE 3599999999 PRECEDING))::BIGINT AS requests_3600s,
    (epoch_us(ts) - lag(epoch_us(ts)) OVER series) / 1e6 AS seconds_since_last,
    seconds_since_last IS NULL AS is_new_source
FROM (SELECT source_ip, ts, count(*) AS n FROM clean_records GROUP BY ALL)
WINDOW series AS (PARTITION BY source_ip ORDER BY epoch_us(ts))
