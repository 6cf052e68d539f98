SELECT minute_start - to_minutes(earlier) AS window_start, dimension,
    coalesce(if(dimension = 'protocol', protocol, country), 'UNKNOWN') AS category,
    count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start, dimension) AS share_of_window
FROM messages, range(5) steps(earlier), unnest(['protocol', 'country']) dimensions(dimension)
WHERE ts IS NOT NULL GROUP BY 1, 2, 3
