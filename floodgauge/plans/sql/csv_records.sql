-- The well-formed CSV lines, typed.
SELECT *,
    coalesce(source_ip <> '0.0.0.0'
        AND regexp_full_match(source_ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}'), false)
        AS valid_source
FROM (SELECT fields,
    CASE WHEN regexp_full_match(fields[1],
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND fields[1] NOT LIKE '0000%' THEN try_cast(fields[1] AS TIMESTAMP) END AS ts,
    CASE WHEN trim(fields[1], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[1] END AS event_time,
    CASE WHEN trim(fields[2], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[2] END AS source_ip,
    CASE WHEN trim(fields[3], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[3] END AS dest_ip,
    try_cast(regexp_extract(fields[4], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS source_port,
    try_cast(regexp_extract(fields[5], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS dest_port,
    CASE WHEN trim(fields[6], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[6] END AS protocol,
    try_cast(regexp_extract(fields[7], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS packet_size,
    try_cast(regexp_extract(fields[8], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS ttl,
    CASE WHEN trim(fields[9], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[9] END AS flags,
    try_cast(regexp_extract(fields[10], '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DOUBLE)
        AS response_time_ms,
    CASE WHEN trim(fields[11], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[11] END AS country,
    CASE WHEN trim(fields[12], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[12] END AS service,
    try_cast(regexp_extract(fields[13], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS bytes_sent,
    try_cast(regexp_extract(fields[14], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS bytes_received,
    try_cast(regexp_extract(fields[15], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS packets_sent,
    try_cast(regexp_extract(fields[16], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS packets_received,
    CASE WHEN trim(fields[17], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[17] END AS session_id,
    CASE fields[18] WHEN 'True' THEN true WHEN 'False' THEN false END AS is_attack,
    CASE WHEN trim(fields[19], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[19] END AS attack_type,
    CASE WHEN trim(fields[20], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[20] END AS http_method,
    CASE WHEN trim(fields[21], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[21] END AS uri_path,
    try_cast(regexp_extract(fields[22], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS status_code,
    CASE WHEN trim(fields[23], ' ') NOT IN ('', 'nan', 'NaN') THEN fields[23] END AS user_agent
FROM csv_lines WHERE kind = 'well_formed')
