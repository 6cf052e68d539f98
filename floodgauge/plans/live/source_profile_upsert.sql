SELECT source_ip, coalesce(sum(request_count), 0)::BIGINT AS request_count,
    coalesce(sum(alert_count), 0)::BIGINT AS alert_count, min(first_seen) AS first_seen,
    max(last_seen) AS last_seen,
    list_sort(list_distinct(flatten(list(ports_accessed)))) AS ports_accessed,
    [name FOR name IN list_sort(list_distinct(flatten(list(protocols))))
        IF trim(name, ' ') NOT IN ('', 'nan', 'NaN')] AS protocols
FROM (
    SELECT * FROM source_profiles
    UNION ALL SELECT source_ip, 1, 0, ts, ts, [dest_port], [protocol] FROM attributed_rows
    UNION ALL SELECT source_ip, 0, 1, NULL, NULL, [], [] FROM readable_alerts WHERE valid_source)
GROUP BY source_ip
