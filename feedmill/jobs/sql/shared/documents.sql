SELECT * FROM (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS d
    FROM (SELECT object_key, string_split(object_key, '/')[2] AS collection,
                 generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
          FROM (SELECT object_key, string_split(decode(content, 'replace'), chr(10)) AS lines
                FROM bucket_objects WHERE object_key LIKE 'docs/%/%')))
WHERE json_type(d) = 'OBJECT'
