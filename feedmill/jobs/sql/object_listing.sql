SELECT object_key, row_number() OVER (ORDER BY object_key) AS list_index, modified_at,
       octet_length(content) AS size_bytes, md5(content) AS etag, unhex(left(hex(content), 200)) AS range_bytes
FROM bucket_objects
