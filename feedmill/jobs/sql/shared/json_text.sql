CASE WHEN json_type(@) = 'VARCHAR' THEN json_extract_string(@, '$') END
