SELECT window_start, country, count(DISTINCT source_ip) FILTER (suspect) AS suspect_sources,
    count(*) FILTER (suspect) AS suspect_records, count(DISTINCT source_ip) AS all_sources
FROM (SELECT *, syn_suspect OR http_suspect OR udp_suspect AS suspect FROM attributed_rows)
WHERE country IS NOT NULL GROUP BY ALL HAVING suspect_sources >= 3
