SELECT regexp_replace(object_key, '[^/]*$', '') AS folder, object_key AS entry_name,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM bucket_objects WHERE content IS NOT NULL AND NOT ends_with(object_key, '/')
