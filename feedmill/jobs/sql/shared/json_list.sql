CASE WHEN json_type(@) = 'ARRAY' THEN json_extract(@, '$[*]') ELSE [] END
