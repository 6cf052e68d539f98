SELECT source_ip, ts, requests_60s, rows_at_ts AS alerts, 'HIGH' AS severity,
    0.9::DOUBLE AS confidence
FROM trailing_minutes WHERE requests_60s > 100
