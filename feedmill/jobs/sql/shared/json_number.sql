CASE WHEN json_type(@) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(json_extract_string(@, '$') AS DOUBLE))
     THEN try_cast(json_extract_string(@, '$') AS DOUBLE) END
