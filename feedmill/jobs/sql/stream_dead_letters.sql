SELECT topic, msg_partition, msg_offset, msg_key, sent_at, payload, reason
FROM ({{checked_messages}}) WHERE reason IS NOT NULL
