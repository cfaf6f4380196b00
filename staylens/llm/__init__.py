"""Text corpus preprocessing for language model training.

Operators require a non-null `doc_id` plus the columns named in their docstrings. Other columns are
ignored regardless of name, or passed through where documented. A word is a sequence of characters
other than ASCII whitespace. Nothing else in the library depends on this package.
"""
