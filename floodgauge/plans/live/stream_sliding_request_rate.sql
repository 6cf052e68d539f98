SELECT source_ip, time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(earlier) AS window_start,
    count(*) AS requests, count(DISTINCT dest_port) AS ports, count(*) > 100 AS over_limit
FROM attributed_messages, range(0, 60, 10) steps(earlier) GROUP BY ALL
