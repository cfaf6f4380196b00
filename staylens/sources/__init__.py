"""Readers and writers: declared schemas, Parquet tables, supplier CSV, change logs and models."""
