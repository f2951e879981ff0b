SELECT msg_partition, msg_offset, {{json_integer:document.header.serial}} AS serial,
       {{json_text:document.body.symbol}} AS symbol,
       [try_cast({{json_integer:json_extract(l, '$.direction')}} AS INT) FOR l IN levels] AS directions,
       [try_cast({{json_integer:json_extract(l, '$.rank')}} AS INT) FOR l IN levels] AS ranks,
       [{{json_integer:json_extract(l, '$.price')}} FOR l IN levels] AS prices,
       [{{json_number:json_extract(y, '$.term')}} FOR y IN yields] AS terms,
       [{{json_number:json_extract(y, '$.rate')}} FOR y IN yields] AS rates
FROM (SELECT *, {{json_list:document.body.levels}} AS levels, {{json_list:document.body.yields}} AS yields
      FROM ({{checked_messages}}) WHERE format = 'nested' AND reason IS NULL)
