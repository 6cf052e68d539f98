SELECT source_ip, ts, ports_60s, 'MEDIUM' AS severity, 0.8::DOUBLE AS confidence
FROM trailing_minutes WHERE ports_60s > 10
