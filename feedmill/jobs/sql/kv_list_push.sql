SELECT tag AS list_key, row_number() OVER (PARTITION BY tag ORDER BY reading_id) - 1 AS item_no, value_text AS item
FROM tag_readings WHERE value_text IS NOT NULL
