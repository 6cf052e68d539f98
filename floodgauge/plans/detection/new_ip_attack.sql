SELECT source_ip, first_ts, count(*) AS requests, count(DISTINCT dest_ip) AS targets,
    'HIGH' AS severity, 0.85::DOUBLE AS confidence
FROM (SELECT *, min(ts) OVER (PARTITION BY source_ip) AS first_ts FROM attributed_rows)
ANTI JOIN source_profiles USING (source_ip)
WHERE ts < first_ts + INTERVAL 60 SECOND GROUP BY ALL HAVING count(*) > 50
