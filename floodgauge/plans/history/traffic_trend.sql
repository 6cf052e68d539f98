WITH counts AS (
    SELECT dest_ip, minute_start, count(ts) AS records
    FROM (
        SELECT dest_ip, unnest(generate_series(min(minute_start), max(minute_start),
            INTERVAL 1 MINUTE)) AS minute_start
        FROM timed_rows WHERE dest_ip IS NOT NULL GROUP BY dest_ip)
    LEFT JOIN timed_rows USING (dest_ip, minute_start) GROUP BY ALL)
SELECT *, records - lag(records) OVER series AS delta,
    100 * delta / nullif(lag(records) OVER series, 0) AS percent_change,
    avg(records) OVER (series ROWS 4 PRECEDING) AS moving_avg
FROM counts WINDOW series AS (PARTITION BY dest_ip ORDER BY minute_start)
