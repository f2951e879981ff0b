"""Writers for partitioned tables, data exchange files, databases, key-value stores and message logs."""
