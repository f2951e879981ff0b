SELECT topic, msg_partition, msg_offset, row_no, {{integer:f[1]}} AS hardware_id, {{stamp:f[2]}} AS ts,
       {{number:f[3]}} AS temperature, {{number:f[4]}} AS humidity, {{number:f[5]}} AS voltage
FROM (SELECT topic, msg_partition, msg_offset, (generate_subscripts(pieces, 1) - 1)::INT AS row_no,
             string_split(unnest(pieces), ',') AS f
      FROM ({{checked_messages}}) WHERE format = 'csv' AND reason IS NULL)
