SELECT topic, msg_partition, min(msg_offset) AS low_offset, max(msg_offset) + 1 AS high_offset,
       count(DISTINCT msg_offset) AS message_count
FROM broker_messages GROUP BY topic, msg_partition
