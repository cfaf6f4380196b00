"""Structured Streaming jobs that incrementally update stored results as files arrive.

All jobs share three guarantees. Late data is never dropped, so there is no watermark. Redelivered
rows are counted once. A job stopped at any point resumes from its checkpoint without losing or
duplicating rows.
"""
