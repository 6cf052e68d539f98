WITH survivors AS (
    SELECT 0 AS stage_no, * FROM log_rows
    UNION ALL BY NAME SELECT 1 AS stage_no, * FROM timed_rows
    UNION ALL BY NAME SELECT 2 AS stage_no, * FROM attributed_rows
    UNION ALL BY NAME SELECT 3 AS stage_no, * FROM attributed_rows
        WHERE NOT size_outlier AND NOT time_outlier
    UNION ALL BY NAME SELECT 4 AS stage_no, * FROM clean_records)
SELECT stages.stage_no::BIGINT AS stage_no, stage_name, count(valid_source) AS records,
    coalesce(lag(records) OVER (ORDER BY stages.stage_no) - records, 0) AS removed,
    count(*) FILTER (is_attack) AS attack_records, count(DISTINCT source_ip) AS sources,
    avg(packet_size) AS mean_packet_size, avg(response_time_ms) AS mean_response_ms
FROM (VALUES (0, 'raw'), (1, 'valid_time'), (2, 'valid_source'), (3, 'no_outliers'),
    (4, 'no_duplicates')) stages(stage_no, stage_name)
LEFT JOIN survivors USING (stage_no) GROUP BY stages.stage_no, stage_name
