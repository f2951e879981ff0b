"""Readers: columnar files, object stores, archives, documents, wide-column stores, databases and message logs."""
