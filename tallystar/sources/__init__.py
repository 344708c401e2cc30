"""Data I/O: declared schemas, source directories, databases and published tables."""
