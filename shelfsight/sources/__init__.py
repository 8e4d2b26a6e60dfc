"""Data I/O: table schemas, raw text files and atomically published outputs."""
