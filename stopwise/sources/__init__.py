"""Readers and writers: feed files, archives, Parquet, CSV, the catalog and databases."""
