SELECT source_ip, dest_ip, window_start, count(*) AS web_requests,
    count(*) FILTER (status_code IS NULL AND coalesce(response_time_ms >= 30000, true))
        AS incomplete_requests,
    incomplete_requests / web_requests AS incomplete_share
FROM attributed_rows
WHERE dest_ip IS NOT NULL AND http_method IS NOT NULL AND dest_port IN (80, 443, 8080, 8443)
GROUP BY 1, 2, 3 HAVING incomplete_requests > 10
