-- For each source and instant, its requests and ports in the 60 seconds up to it.
SELECT DISTINCT source_ip, ts, count(*) OVER minute AS requests_60s,
    count(DISTINCT dest_port) OVER minute AS ports_60s,
    count(*) OVER (PARTITION BY source_ip, ts) AS rows_at_ts
FROM attributed_rows
WINDOW minute AS (PARTITION BY source_ip ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)
