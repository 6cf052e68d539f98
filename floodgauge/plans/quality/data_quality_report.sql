SELECT finding, records, 100.0 * records / nullif(all_rows, 0) AS percent_of_rows
FROM (
    SELECT count(*) AS all_rows,
        count(*) FILTER (event_time IS NULL) AS missing_timestamp,
        count(*) FILTER (event_time IS NOT NULL AND ts IS NULL) AS corrupt_timestamp,
        count(*) FILTER (source_ip IS NULL) AS missing_source_ip,
        count(*) FILTER (source_ip IS NOT NULL AND NOT valid_source) AS malformed_source_ip,
        count(*) FILTER (size_outlier) AS packet_size_outlier,
        count(*) FILTER (time_outlier) AS response_time_outlier,
        count(*) FILTER (ts IS NULL OR NOT valid_source OR size_outlier OR time_outlier)
            AS rejected,
        count(*) - count(DISTINCT stored) AS duplicate,
        (SELECT count(*) FROM clean_records) AS clean
    FROM log_rows
) UNPIVOT (records FOR finding IN (COLUMNS(* EXCLUDE (all_rows))))
