SELECT *, CASE
    WHEN format IS NULL THEN NULL
    WHEN payload IS NULL THEN 'null_payload'
    WHEN format = 'csv' THEN CASE WHEN len([p FOR p IN pieces IF len(string_split(p, ',')) <> 5]) > 0 THEN 'field_count' END
    WHEN document IS NULL THEN 'not_json'
    WHEN json_type(document) = 'OBJECT' THEN NULL
    WHEN format = 'json' AND json_type(document) = 'ARRAY'
         AND len([t FOR t IN json_type(document, '$[*]') IF t <> 'OBJECT']) = 0 THEN NULL
    ELSE 'wrong_shape' END AS reason
FROM (
    SELECT *, CASE WHEN regexp_full_match(topic, 'plant/[^/]*/csv') THEN 'csv'
                   WHEN regexp_full_match(topic, 'plant/[^/]*/json') THEN 'json'
                   WHEN topic = 'market/bond/depth' THEN 'nested' END AS format,
           [p FOR p IN string_split(payload, ';') IF p <> ''] AS pieces,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM (SELECT DISTINCT * FROM broker_messages))
