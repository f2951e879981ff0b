SELECT * FROM quote_snapshots
