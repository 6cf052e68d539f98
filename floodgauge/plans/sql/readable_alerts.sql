-- Each readable alert once, typed.
SELECT *, date_trunc('minute', ts) AS minute_start,
    coalesce(source_ip <> '0.0.0.0'
        AND regexp_full_match(source_ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}'), false)
        AS valid_source
FROM (SELECT message_id,
    CASE WHEN regexp_full_match(texts[1],
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND texts[1] NOT LIKE '0000%' THEN try_cast(texts[1] AS TIMESTAMP) END AS detected_at,
    CASE WHEN regexp_full_match(texts[2],
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND texts[2] NOT LIKE '0000%' THEN try_cast(texts[2] AS TIMESTAMP) END AS ts,
    CASE WHEN trim(texts[3], ' ') NOT IN ('', 'nan', 'NaN') THEN texts[3] END AS alert_type,
    CASE WHEN trim(texts[4], ' ') NOT IN ('', 'nan', 'NaN') THEN texts[4] END AS severity,
    CASE WHEN trim(texts[5], ' ') NOT IN ('', 'nan', 'NaN') THEN texts[5] END AS source_ip,
    CASE WHEN trim(texts[6], ' ') NOT IN ('', 'nan', 'NaN') THEN texts[6] END AS dest_ip,
    CASE WHEN trim(texts[7], ' ') NOT IN ('', 'nan', 'NaN') THEN texts[7] END AS protocol,
    coalesce(try_cast(regexp_extract(texts[8], '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DOUBLE), 0.5)
        AS confidence,
    try_cast(regexp_extract(texts[9], '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DOUBLE) AS metric,
    try_cast(regexp_extract(texts[10], '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DOUBLE) AS threshold,
    try_cast(regexp_extract(texts[11], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS dest_port,
    try_cast(regexp_extract(texts[12], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS packet_size
FROM (
    SELECT DISTINCT message_id, json_extract_string(if(json_valid(alert_json), alert_json, NULL), [
        '$.timestamp', '$.record_data.timestamp', '$.alert_type', '$.severity', '$.source_ip',
        '$.dest_ip', '$.protocol', '$.confidence', '$.metrics.metric', '$.metrics.threshold',
        '$.record_data.dest_port', '$.record_data.packet_size']) AS texts
    FROM alert_messages))
WHERE alert_type IS NOT NULL AND detected_at IS NOT NULL
