"""Data I/O: source definitions, readers and table storage."""
