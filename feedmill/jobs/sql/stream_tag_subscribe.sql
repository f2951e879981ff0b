SELECT reading_id, tag, read_at, quality, value_type, double_value, int_value, bool_value, string_value
FROM ({{typed_readings}})
