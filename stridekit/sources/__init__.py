"""Readers and writers: Parquet tables, JSON-lines payloads, CSV files and JDBC."""
