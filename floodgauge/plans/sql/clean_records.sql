-- The rows without any defect, once each.
SELECT DISTINCT * EXCLUDE (stored, event_time)
FROM attributed_rows WHERE NOT size_outlier AND NOT time_outlier
