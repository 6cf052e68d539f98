WITH volumes AS (SELECT minute_start, count(*) AS volume FROM timed_rows GROUP BY ALL),
hot AS (
    SELECT *, minute_start - to_minutes(row_number() OVER (ORDER BY minute_start)) AS run
    FROM volumes WHERE volume > 10 * (SELECT median(volume) FROM volumes))
SELECT min(minute_start) AS window_start, max(minute_start) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS records, max(volume) AS peak_records,
    count(*) FILTER (is_attack) / count(*) AS attack_share,
    first(attack_type ORDER BY of_type DESC, attack_type) AS leading_type
FROM (
    SELECT *, count(attack_type) OVER (PARTITION BY run, attack_type) AS of_type
    FROM timed_rows JOIN hot USING (minute_start))
GROUP BY run
