"""Readers and writers: typed table scans, raw files, partitioned tables, JDBC."""
