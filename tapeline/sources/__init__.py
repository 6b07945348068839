"""Data I/O: feed readers and parsers, Parquet tables, and scratch storage."""
