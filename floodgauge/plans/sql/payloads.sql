-- The payload fields of each message, typed.
SELECT *,
    coalesce(source_ip <> '0.0.0.0'
        AND regexp_full_match(source_ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}'), false)
        AS valid_source
FROM (SELECT message_id, payload_form,
    CASE WHEN regexp_full_match(texts[1],
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND texts[1] NOT LIKE '0000%' THEN try_cast(texts[1] AS TIMESTAMP) END AS ts,
    CASE WHEN trim(texts[2], ' ') NOT IN ('', 'nan', 'NaN') THEN texts[2] END AS source_ip,
    CASE WHEN trim(texts[3], ' ') NOT IN ('', 'nan', 'NaN') THEN texts[3] END AS dest_ip,
    try_cast(regexp_extract(texts[4], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS source_port,
    try_cast(regexp_extract(texts[5], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS dest_port,
    try_cast(regexp_extract(texts[6], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS packet_size,
    CASE WHEN trim(texts[7], ' ') NOT IN ('', 'nan', 'NaN') THEN texts[7] END AS flags,
    try_cast(regexp_extract(texts[8], '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DOUBLE)
        AS response_time_ms,
    CASE WHEN trim(texts[9], ' ') NOT IN ('', 'nan', 'NaN') THEN texts[9] END AS country,
    try_cast(regexp_extract(texts[10], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS bytes_sent,
    CASE WHEN trim(texts[11], ' ') NOT IN ('', 'nan', 'NaN') THEN texts[11] END AS http_method,
    try_cast(regexp_extract(texts[12], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS status_code
FROM (
    SELECT message_id,
        CASE json_type(document) WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'printed'
            ELSE 'unreadable' END AS payload_form,
        [CASE json_type(document) WHEN 'OBJECT' THEN json_extract_string(document, name)
            WHEN 'VARCHAR' THEN ltrim([line[len(name) + 1:]
                FOR line IN string_split(json_extract_string(document, '$'), chr(10))
                IF starts_with(line, name || '  ')][1], ' ') END
         FOR name IN ['timestamp', 'source_ip', 'dest_ip', 'source_port', 'dest_port',
             'packet_size',
            'flags', 'response_time_ms', 'country', 'bytes_sent', 'http_method', 'status_code']
        ] AS texts
    FROM (SELECT DISTINCT message_id, if(json_valid(payload), payload, NULL) AS document
        FROM traffic_messages)))
