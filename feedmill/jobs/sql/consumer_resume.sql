SELECT DISTINCT m.*
FROM broker_messages m JOIN ({{committed_positions}}) USING (topic, msg_partition)
WHERE group_name = 'archiver' AND (committed_offset IS NULL OR msg_offset >= committed_offset)
