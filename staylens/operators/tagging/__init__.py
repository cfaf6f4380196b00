"""Tagging listings and searches from an editable rule table, and matching the two by their tags."""
