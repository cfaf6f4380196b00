"""Batch search with rule-based or text relevance scoring, and search demand analytics."""
