SELECT minute_start, records, earlier / 5 AS baseline_avg, records / (earlier / 5) AS spike_ratio
FROM (
    SELECT minute_start, count(*) AS records, min(minute_start) OVER () AS first_minute,
        sum(count(*)) OVER (ORDER BY minute_start
            RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS earlier
    FROM timed_rows GROUP BY minute_start)
WHERE records * 5 > earlier * 10 AND minute_start >= first_minute + INTERVAL 5 MINUTE
