WITH fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM unnest(['packet_size', 'response_time_ms', 'bytes_sent', 'bytes_received']) c(column_name)
    LEFT JOIN finite_values USING (column_name) GROUP BY column_name)
SELECT column_name, count(value) AS filled, q1, q3, low_fence, high_fence,
    count(*) FILTER (value < low_fence) AS low_outliers,
    count(*) FILTER (value > high_fence) AS high_outliers
FROM fences LEFT JOIN finite_values USING (column_name) GROUP BY ALL
