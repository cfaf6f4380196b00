"""The search index: full rebuilds with vectors, load audits and incremental updates."""
