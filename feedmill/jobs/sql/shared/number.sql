CASE WHEN regexp_full_match(@, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND isfinite(try_cast(@ AS DOUBLE))
     THEN try_cast(@ AS DOUBLE) END
