SELECT DISTINCT ON (source_ip, ts) source_ip, ts, count(packet_size) OVER recent AS sizes,
    avg(packet_size) OVER recent AS size_mean, stddev_samp(packet_size) OVER recent AS size_std
FROM clean_records
WINDOW recent AS (PARTITION BY source_ip ORDER BY epoch_us(ts) RANGE 299999999 PRECEDING)
