"""Signal processing over many series, any of which may be too long for one task."""
