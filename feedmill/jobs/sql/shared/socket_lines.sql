WITH bytes AS (
    SELECT link_id, head_chunk_no, chunk_no, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS byte
    FROM (SELECT *, regexp_extract_all(hex(chunk), '..') AS pairs FROM ({{framed_chunks}}))
), lines AS (
    SELECT link_id, head_chunk_no, line_no, max(chunk_no) AS end_chunk_no,
           regexp_replace(string_agg(byte, '' ORDER BY chunk_no, place), '(0D)?0A$', '') AS content
    FROM (SELECT *, count(*) FILTER (byte = '0A') OVER (PARTITION BY link_id, head_chunk_no ORDER BY chunk_no, place
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
          FROM bytes)
    GROUP BY link_id, head_chunk_no, line_no HAVING bool_or(byte = '0A'))
SELECT link_id, head_chunk_no, row_number() OVER (PARTITION BY link_id, head_chunk_no ORDER BY line_no) - 1 AS record_no,
       try(decode(unhex(content))) AS record_text, end_chunk_no
FROM lines WHERE content <> ''
