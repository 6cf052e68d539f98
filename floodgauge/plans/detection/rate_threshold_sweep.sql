SELECT threshold, count(*) FILTER (requests > threshold AND attack_label) AS true_pos,
    count(*) FILTER (requests > threshold AND NOT attack_label) AS false_pos,
    count(*) FILTER (requests <= threshold AND attack_label) AS false_neg,
    count(*) FILTER (requests <= threshold AND NOT attack_label) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM range(1, 201) settings(threshold) LEFT JOIN source_minutes ON true GROUP BY threshold
