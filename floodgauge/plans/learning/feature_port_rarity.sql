SELECT source_ip, minute_start, count(*) AS requests, avg(rarity) AS mean_rarity,
    max(rarity) AS max_rarity
FROM (
    SELECT *, ln(count(*) OVER ()
        / count(*) OVER (PARTITION BY dest_port, source_port < 1024, source_port > 49151)) AS rarity
    FROM clean_records WHERE source_port IS NOT NULL AND dest_port IS NOT NULL)
GROUP BY ALL
