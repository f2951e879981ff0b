WITH lists AS (
    SELECT topic, msg_partition, msg_offset,
           if(json_type(document) = 'OBJECT', [document], json_extract(document, '$[*]')) AS objects
    FROM ({{checked_messages}}) WHERE format = 'json' AND reason IS NULL
), objects AS (
    SELECT *, (generate_subscripts(objects, 1) - 1)::INT AS row_no, unnest(objects) AS o FROM lists)
SELECT topic, msg_partition, msg_offset, row_no, {{json_integer:o.hardwareId}} AS hardware_id, {{stamp:written}} AS ts,
       {{json_number:o.temperature}} AS temperature, {{json_number:o.humidity}} AS humidity,
       {{json_number:o.voltage}} AS voltage
FROM (SELECT *, {{json_text:o.ts}} AS written FROM objects)
