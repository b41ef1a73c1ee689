"""Readers and writers: Parquet tables, CSV files, keyed stores, documents."""
