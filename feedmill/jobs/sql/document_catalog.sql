SELECT collection, field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_kind,
       count(*) AS document_count
FROM (SELECT collection, member.key AS field, arg_max(member.type, member.id) AS kind
      FROM ({{documents}}), json_each(d) member GROUP BY collection, object_key, line_no, member.key)
GROUP BY ALL
