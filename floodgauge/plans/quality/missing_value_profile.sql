SELECT column_name, counts.total_rows, counts.null_rows, counts.blank_rows,
    100.0 * (counts.null_rows + counts.blank_rows) / nullif(counts.total_rows, 0) AS missing_percent
FROM (
    SELECT {'total_rows': count(*), 'null_rows': count(*) - count(COLUMNS(*)),
        'blank_rows': count(if(trim(COLUMNS(*)::VARCHAR, ' ') IN ('', 'nan', 'NaN'), 1, NULL))}
    FROM traffic_log
) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
