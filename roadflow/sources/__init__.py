"""Readers and writers at the edges: Parquet tables, file streams, JDBC, HTTP."""
