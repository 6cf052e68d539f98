SELECT source_ip, minute_start, requests, baseline_avg, baseline_std, threshold,
    'MEDIUM' AS severity, 0.7::DOUBLE AS confidence
FROM source_minutes JOIN baselines USING (minute_start)
WHERE baseline_std > 0 AND requests > threshold
