CASE WHEN json_type(@) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(@, '$') AS BIGINT) END
