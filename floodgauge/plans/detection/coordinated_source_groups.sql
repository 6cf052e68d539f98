WITH RECURSIVE took_part AS (
    SELECT DISTINCT source_ip, alert_type, dest_ip, dest_port, minute_start FROM readable_alerts
    WHERE valid_source
), links AS (
    SELECT DISTINCT a.source_ip AS a, b.source_ip AS b
    FROM took_part a JOIN took_part b USING (alert_type, dest_ip, dest_port, minute_start)
), reach AS (
    SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS source_ip, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
