SELECT unnest(['snappy', 'gzip', 'zstd']) AS codec, * FROM quote_snapshots
