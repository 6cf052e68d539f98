WITH cases AS (
    SELECT attack_label, list(alert_type) AS raised
    FROM source_minutes LEFT JOIN layered_alerts USING (source_ip, minute_start)
    WHERE attack_label IS NOT NULL GROUP BY source_ip, minute_start, attack_label
), judged AS (
    SELECT rule_name, attack_label, coalesce(list_bool_or([CASE rule_name
        WHEN 'ANY_RULE' THEN NOT starts_with(name, 'KNOWN_')
        WHEN 'KNOWN_WINDOW' THEN starts_with(name, 'KNOWN_')
        ELSE name = rule_name END FOR name IN raised]), false) AS flagged
    FROM unnest(['HIGH_REQUEST_RATE', 'PORT_SCAN', 'NEW_IP_ATTACK', 'ANOMALOUS_TRAFFIC',
        'SYN_FLOOD_SUSPECT', 'HTTP_FLOOD_SUSPECT', 'UDP_AMPLIFICATION_SUSPECT', 'ANY_RULE',
        'KNOWN_WINDOW']) names(rule_name) LEFT JOIN cases ON true)
SELECT rule_name, count(*) FILTER (flagged AND attack_label) AS true_pos,
    count(*) FILTER (flagged AND NOT attack_label) AS false_pos,
    count(*) FILTER (NOT flagged AND attack_label) AS false_neg,
    count(*) FILTER (NOT flagged AND NOT attack_label) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate,
    (true_pos + true_neg) / nullif(count(attack_label), 0) AS accuracy
FROM judged GROUP BY rule_name
