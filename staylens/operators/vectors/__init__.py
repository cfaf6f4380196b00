"""Cosine similarity search, clustering and data quality checks for hotel vectors."""
