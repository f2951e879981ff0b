SELECT topic, msg_partition, msg_offset, word, count(*) AS word_count, split_part(topic, '/', 2) AS site,
       CASE WHEN regexp_full_match(msg_key, 'dev-[0-9]{1,18}') THEN msg_key[5:]::BIGINT END AS device_id
FROM (SELECT * EXCLUDE (payload), unnest(string_split(payload, ' ')) AS word
      FROM (SELECT DISTINCT * FROM broker_messages WHERE regexp_full_match(topic, 'plant/[^/]*/log')))
WHERE word <> '' GROUP BY topic, msg_partition, msg_offset, msg_key, word
