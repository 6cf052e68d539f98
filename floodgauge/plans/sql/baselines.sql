-- For each minute, all sources' request counts in the five minutes before it.
SELECT minute_start + to_minutes(later) AS minute_start, count(*) AS samples,
    avg(requests) AS baseline_avg, stddev_samp(requests) AS baseline_std,
    avg(requests) + 2 * stddev_samp(requests) AS threshold
FROM source_minutes, range(1, 6) steps(later) GROUP BY 1 HAVING count(*) >= 10
