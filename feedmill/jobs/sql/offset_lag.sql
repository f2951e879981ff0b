SELECT group_name, topic, msg_partition, low_offset, high_offset, committed_offset,
       CASE WHEN high_offset IS NOT NULL THEN greatest(high_offset - greatest(committed_offset, low_offset), 0) END
           AS offset_lag,
       (SELECT count(DISTINCT msg_offset) FROM broker_messages m
        WHERE m.topic = p.topic AND m.msg_partition = p.msg_partition
          AND (p.committed_offset IS NULL OR m.msg_offset >= p.committed_offset)) AS pending_count
FROM ({{committed_positions}}) p LEFT JOIN ({{log_partitions}}) USING (topic, msg_partition)
