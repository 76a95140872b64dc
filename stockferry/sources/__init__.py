"""Readers and writers for databases, Parquet tables, CSV files, stock sheets and INSERT scripts."""
