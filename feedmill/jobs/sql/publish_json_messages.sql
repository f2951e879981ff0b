SELECT 'tags/plain' AS topic, reading_id, tag AS msg_key, value_text AS payload FROM tag_readings
UNION ALL
SELECT 'tags/json', reading_id, tag,
       json_object('tag', tag, 'time', strftime(read_at, '%Y.%m.%dT%H:%M:%S.%g'), 'value', value_text,
                   'quality', quality)::VARCHAR
FROM tag_readings
