SELECT link_id, head_chunk_no, count(*) AS chunk_count, sum(octet_length(chunk))::BIGINT AS size_bytes,
       unhex(string_agg(hex(chunk), '' ORDER BY chunk_no)) AS frame_bytes,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ({{framed_chunks}})
GROUP BY link_id, head_chunk_no
