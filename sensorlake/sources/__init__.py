"""Data sources and sinks: the log, tables, the catalog and the gzip archive."""
