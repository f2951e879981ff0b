WITH messages AS (
    SELECT msg_partition, msg_offset, document AS d, {{json_list:document.body.levels}} AS items
    FROM ({{checked_messages}}) WHERE format = 'nested' AND reason IS NULL
), levels AS (
    SELECT * EXCLUDE (items), items[level_no] AS l
    FROM (SELECT *, unnest(range(least(len(items), 1), len(items) + 1)) AS level_no FROM messages)
), quotes AS (
    SELECT *, items[quote_no] AS q
    FROM (SELECT *, unnest(range(least(len(items), 1), len(items) + 1)) AS quote_no
          FROM (SELECT *, {{json_list:l.quotes}} AS items FROM levels)))
SELECT msg_partition, msg_offset, level_no::INT AS level_no, quote_no::INT AS quote_no,
       {{json_integer:d.header.serial}} AS serial, {{json_text:d.header.sender}} AS sender,
       {{json_text:d.body.symbol}} AS symbol, try_cast({{json_integer:d.body.depth}} AS INT) AS depth,
       CASE side WHEN 0 THEN 'BID' WHEN 1 THEN 'ASK' ELSE side::VARCHAR END AS direction,
       try_cast({{json_integer:l.rank}} AS INT) AS rank, {{json_integer:l.price}} AS price,
       {{json_text:q.dealer}} AS dealer, {{json_integer:q.size}} AS size
FROM (SELECT *, try_cast({{json_integer:l.direction}} AS INT) AS side FROM quotes)
