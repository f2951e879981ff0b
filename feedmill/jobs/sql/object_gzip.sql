SELECT object_key, octet_length(content) AS size_bytes, md5(content) AS etag
FROM bucket_objects WHERE content IS NOT NULL
