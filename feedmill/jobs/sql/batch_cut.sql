WITH RECURSIVE messages AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY topic, msg_partition ORDER BY sent_at, msg_offset) AS n,
           count(*) OVER (PARTITION BY topic, msg_partition ORDER BY epoch_us(sent_at)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 999999 FOLLOWING) AS last_in_time
    FROM (SELECT DISTINCT topic, msg_partition, msg_offset, sent_at FROM broker_messages)
), batches AS (
    SELECT topic, msg_partition, 0::BIGINT AS batch_no, msg_offset, sent_at, n, least(n + 19, last_in_time) AS last_n
    FROM messages WHERE n = 1
    UNION ALL
    SELECT m.topic, m.msg_partition, batch_no + 1, m.msg_offset, m.sent_at, m.n, least(m.n + 19, m.last_in_time)
    FROM batches b JOIN messages m ON m.topic = b.topic AND m.msg_partition = b.msg_partition AND m.n = b.last_n + 1
), sized AS (
    SELECT *, last_n - n + 1 AS size, (last_n - n + 4) // 4 AS share FROM batches)
SELECT b.topic, b.msg_partition, batch_no, b.msg_offset AS first_offset, m.msg_offset AS last_offset,
       b.sent_at AS opened_at, size::INT AS message_count,
       [least(share, size - taken)::INT FOR taken IN range(0, size, share)] AS slice_sizes
FROM sized b JOIN messages m ON m.topic = b.topic AND m.msg_partition = b.msg_partition AND m.n = b.last_n
