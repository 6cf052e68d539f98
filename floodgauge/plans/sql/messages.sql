-- Each message once: its typed envelope and some payload fields.
SELECT envelope.*, date_trunc('minute', envelope.ts) AS minute_start,
    payloads.* EXCLUDE (message_id, ts, source_ip, dest_ip, valid_source)
FROM (SELECT DISTINCT message_id, received_at,
    CASE WHEN regexp_full_match(event_time,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND event_time NOT LIKE '0000%' THEN try_cast(event_time AS TIMESTAMP) END AS ts,
    coalesce(source_ip <> '0.0.0.0'
        AND regexp_full_match(source_ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}'), false)
        AS valid_source,
    CASE WHEN trim(source_ip, ' ') NOT IN ('', 'nan', 'NaN') THEN source_ip END AS source_ip,
    CASE WHEN trim(dest_ip, ' ') NOT IN ('', 'nan', 'NaN') THEN dest_ip END AS dest_ip,
    CASE WHEN trim(protocol, ' ') NOT IN ('', 'nan', 'NaN') THEN protocol END AS protocol,
    coalesce(is_attack = 'True', false) AS is_attack
FROM traffic_messages) envelope JOIN payloads USING (message_id)
