CASE WHEN regexp_full_match(@, '\d{4}\.\d\d\.\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}') AND NOT starts_with(@, '0000')
     THEN try_strptime(@, '%Y.%m.%dT%H:%M:%S.%g') END
