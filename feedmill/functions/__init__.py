"""Column expressions for text parsing and formatting, timestamps, JSON, feed codes, and user-defined functions."""
