SELECT topic, count(*) AS processed_count, count(reason) AS failed_count, min(sent_at) AS first_msg_time,
       max(sent_at) AS last_msg_time, max(sent_at) FILTER (reason IS NOT NULL) AS last_failed_time,
       last(reason ORDER BY sent_at, reason) FILTER (reason IS NOT NULL) AS last_error
FROM ({{checked_messages}})
GROUP BY topic
