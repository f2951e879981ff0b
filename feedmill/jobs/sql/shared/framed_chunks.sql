SELECT * FROM (
    SELECT *, max(chunk_no) FILTER (is_head) OVER (PARTITION BY link_id, stretch ORDER BY chunk_no) AS head_chunk_no
    FROM (SELECT *, chunk_no - row_number() OVER (PARTITION BY link_id ORDER BY chunk_no) AS stretch
          FROM (SELECT DISTINCT * FROM socket_chunks)))
WHERE head_chunk_no IS NOT NULL
