"""Readers and writers: parquet tables, delimited parts, JSON documents, JDBC."""
