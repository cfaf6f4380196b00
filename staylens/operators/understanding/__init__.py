"""Query understanding: cleaning, spelling correction, parsing and budget tier for free-text searches."""
