"""Readers and writers for Parquet tables, CSV files, ZIP archives, the catalog and databases."""
