SELECT source_ip, minute_start, count(*) AS requests,
    count(*) - count(r.user_agent) AS missing_agents, any_value(r.user_agent) AS user_agent
FROM attributed_rows r WHERE http_suspect
GROUP BY ALL HAVING count(*) > 20 AND count(DISTINCT r.user_agent) <= 1
