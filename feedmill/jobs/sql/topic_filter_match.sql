WITH filters(topic_filter, pattern) AS (VALUES
    ('plant/#', '(?s)plant(/.*)?'), ('plant/+/csv', 'plant/[^/]*/csv'), ('plant/velmor/+', 'plant/velmor/[^/]*'),
    ('+/+/log', '[^/]*/[^/]*/log'), ('market/+/depth', 'market/[^/]*/depth'), ('market/status', 'market/status'))
SELECT DISTINCT topic_filter, topic, msg_partition, msg_offset, msg_key, sent_at
FROM broker_messages JOIN filters ON regexp_full_match(topic, pattern)
