CASE WHEN regexp_full_match(@, '-?[0-9]+') THEN try_cast(@ AS BIGINT) END
