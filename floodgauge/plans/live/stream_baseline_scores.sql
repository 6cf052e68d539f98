WITH scored AS (
    SELECT source_ip, minute_start, count(*) AS requests,
        CASE WHEN count(*) OVER recent >= 10 THEN avg(requests) OVER recent END AS baseline_avg,
        CASE WHEN count(*) OVER recent >= 10 THEN stddev_samp(requests) OVER recent END
            AS baseline_std
    FROM attributed_messages GROUP BY 1, 2
    WINDOW recent AS (ORDER BY minute_start
        RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING))
SELECT *,
    coalesce(baseline_std > 0 AND requests > baseline_avg + 2 * baseline_std, false) AS anomalous
FROM scored
