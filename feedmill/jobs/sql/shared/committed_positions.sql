SELECT group_name, topic, msg_partition, arg_max(next_offset, commit_id) FILTER (next_offset >= 0) AS committed_offset
FROM consumer_commits GROUP BY ALL
