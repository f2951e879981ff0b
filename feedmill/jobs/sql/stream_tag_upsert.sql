SELECT tag, reading_id, read_at, value_type, value_text, quality
FROM ({{typed_readings}}) WHERE read_at IS NOT NULL AND value_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY read_at DESC, reading_id DESC) = 1
