SELECT row_key, count(col_name) > 0 AS found, max(cell_text) FILTER (col_name = 'cf:name') AS name,
       max(cell_text) FILTER (col_name = 'cf:active') AS active, max(cell_text) FILTER (col_name = 'meta:note') AS note
FROM (SELECT DISTINCT msg_key AS row_key FROM broker_messages WHERE starts_with(topic, 'plant/') AND msg_key IS NOT NULL)
LEFT JOIN ({{asset_cells}}) USING (row_key)
GROUP BY row_key
