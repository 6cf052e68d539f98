SELECT minute_start, dest_ip, dest_port, coalesce(p.service, 'UNKNOWN') AS service,
    count(DISTINCT source_ip) AS sources, count(*) AS records,
    count(*) - count(response_time_ms) AS unanswered_records
FROM attributed_rows LEFT JOIN port_services p ON port = dest_port
WHERE dest_ip IS NOT NULL AND dest_port IS NOT NULL GROUP BY ALL HAVING sources >= 5
