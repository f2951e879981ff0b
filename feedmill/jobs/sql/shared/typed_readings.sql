SELECT * FROM (
    SELECT *, CASE WHEN value_type = 'DOUBLE' THEN {{number:value_text}} END AS double_value,
           CASE WHEN value_type = 'INT' THEN {{integer:value_text}} END AS int_value,
           CASE WHEN value_type = 'BOOL' THEN {{boolean:value_text}} END AS bool_value,
           CASE WHEN value_type = 'STRING' THEN value_text END AS string_value
    FROM tag_readings WHERE value_type IN ('DOUBLE', 'INT', 'BOOL', 'STRING'))
WHERE value_text IS NULL OR double_value IS NOT NULL OR int_value IS NOT NULL OR bool_value IS NOT NULL
   OR string_value IS NOT NULL
