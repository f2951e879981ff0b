CASE WHEN lower(@) IN ('true', '1') THEN true WHEN lower(@) IN ('false', '0') THEN false END
